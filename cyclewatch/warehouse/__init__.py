"""Warehouse tables and views, the load pipeline and downstream outputs."""
