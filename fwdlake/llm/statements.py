"""DuckDB SQL equivalents of the corpus queries that can be expressed in plain SQL."""

from importlib.resources import files

EXACT_DUPLICATES_SQL = files(__package__).joinpath("exact_duplicates.sql").read_text()
ARCHIVED_PAGES_SQL = files(__package__).joinpath("archived_pages.sql").read_text()
