"""Readers that turn raw lines into typed rows, and the writers (sinks)."""

from quarry.sources.text_lines import read_text_lines, split_document_lines
from quarry.sources.bank import (
    CALL_FIELDS,
    classify_call_lines,
    typed_calls,
    read_delimited,
)
from quarry.sources.packed_records import read_packed_records, explode_fields
from quarry.sources.vectors import parse_vectors
from quarry.sources.arff import arff_schemas, arff_cells

__all__ = [
    "read_text_lines", "split_document_lines", "CALL_FIELDS", "classify_call_lines",
    "typed_calls", "read_delimited", "read_packed_records", "explode_fields",
    "parse_vectors", "arff_schemas", "arff_cells",
]
