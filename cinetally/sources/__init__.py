"""Readers and writers: text lines, typed tables and report text files."""

from cinetally.sources.catalog import parse_catalog_lines, read_movies
from cinetally.sources.dataset import load_text_dataset
from cinetally.sources.lines import scan_lines
from cinetally.sources.report_text import (
    popularity_lines,
    read_popularity_text,
    read_top_rated_text,
    top_rated_lines,
    write_popularity_text,
    write_top_rated_text,
)
from cinetally.sources.reviews import parse_review_lines, read_reviews
from cinetally.sources.tables import read_table

__all__ = [
    "load_text_dataset",
    "parse_catalog_lines",
    "parse_review_lines",
    "popularity_lines",
    "read_movies",
    "read_popularity_text",
    "read_reviews",
    "read_table",
    "read_top_rated_text",
    "scan_lines",
    "top_rated_lines",
    "write_popularity_text",
    "write_top_rated_text",
]
