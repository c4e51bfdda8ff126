"""Test that a row-level diff of two sheet exports finds the same changes as a full cell-level diff."""

from cyclewatch.warehouse import outputs
from tests.building import make_df
from tests.comparing import assert_same_rows


def make_sheet_exports(dashboard_rows, snapshot_rows):
    sheets = {
        outputs.DASHBOARD_SHEET: (
            "economy_id string, observation_date string, rate string",
            dashboard_rows,
        ),
        outputs.SNAPSHOT_SHEET: ("series_id string, title string", snapshot_rows),
    }
    return {
        name: outputs.Export(make_df(schema, rows), len(rows))
        for name, (schema, rows) in sheets.items()
    }


def test_row_level_diff_matches_cell_level_diff():
    unchanged_row = ("1", "2020-01-01", "4")
    old = make_sheet_exports(
        [unchanged_row, ("1", "2020-02-01", None), ("2", "2020-01-01", "5")],
        [("A", "a"), ("B", None)],
    )
    new = make_sheet_exports(
        [unchanged_row, ("1", "2020-02-01", "6"), ("3", "2020-01-01", None)],
        [("A", "b"), ("B", "")],
    )
    expected = outputs.diff_cells(
        outputs.unpivot_sheets(old), outputs.unpivot_sheets(new)
    ).toArrow()
    assert expected.num_rows == 8
    assert_same_rows(outputs.diff_sheets(old, new), expected)
