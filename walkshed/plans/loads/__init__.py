"""Load census revisions, place changes and manual corrections."""
