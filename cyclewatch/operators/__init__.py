"""DataFrame transformations.

Stored observations are unique per series and date, so the date range bounds the size of a series: a
century of daily data is 36,500 rows. The same holds for an economy in a wide table. Only these
bounded groups are used as window partitions. Unbounded groups, such as the feed rows of one series,
the series of one economy or the economies of one month, are either aggregated before the shuffle or
split into smaller groups.
"""
