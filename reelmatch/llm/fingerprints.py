"""Fingerprints for recovering the paragraph-level diff between two versions of a text.

A fingerprint is an invertible Bloom lookup table (IBLT) of paragraph digests. Subtracting two tables
cancels any number of shared paragraphs, and peeling decodes the rest if they fit the table's
capacity. A paragraph is a non-blank line with surrounding whitespace stripped. Paragraphs are
compared as a multiset: order is ignored, but the number of occurrences matters.
"""

import base64
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from reelmatch.llm.arrays import list_array, lengths_to_parent_indices, runs, splitmix64
from reelmatch.llm.chunks import chunked_udf, struct_array
from reelmatch.llm.columns import sanitize_text

# Each digest hashes to one cell per section. A cell stores a count, a sum of digests and a sum of checksums.
SECTIONS = 3
SECTION_CELLS = 6

_MINUS_ONE = np.uint64(2**64 - 1)
_DIFF_SCHEMA = "likeness double, removed array<long>, added array<long>"


def paragraph_digests(text: Column | str) -> Column:
    """Return the digest of each paragraph in order, for mapping a diff back to the text."""

    def compute_digests(texts: pa.Array) -> pa.Array:
        return _hash_paragraphs(texts).as_lists(len(texts))

    return chunked_udf(compute_digests, "array<long>")(sanitize_text(text))


def fingerprint(text: Column | str, section_cells: int = SECTION_CELLS) -> Column:
    """Return the fingerprint of a text of any length, as `32 * SECTIONS * section_cells` characters.

    Equal texts have equal fingerprints. Null and blank texts are treated as having no paragraphs.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return _serialize_sketches(
            _build_sketches(_hash_paragraphs(texts), len(texts), section_cells)
        )

    return chunked_udf(compute_fingerprints, "string")(sanitize_text(text))


def compare_fingerprints(
    old: Column | str, new: Column | str, section_cells: int = SECTION_CELLS
) -> Column:
    """Compute the `likeness`, `removed` and `added` fields of `compare_versions` from stored fingerprints alone.

    The struct is null if the versions differ in too many paragraphs for fingerprints of this size,
    or if either fingerprint is null or has a different size.
    """

    def compare(old_fps: pa.Array, new_fps: pa.Array) -> pa.Array:
        (before, old_is_valid), (after, new_is_valid) = (
            _deserialize_sketches(x, section_cells) for x in (old_fps, new_fps)
        )
        removed, added, is_decoded = _peel(before - after)
        fields = _build_diff(before, removed, added)
        is_valid = is_decoded & old_is_valid & new_is_valid
        return pa.StructArray.from_arrays(
            list(fields.values()), list(fields), mask=pa.array(~is_valid)
        )

    return chunked_udf(compare, _DIFF_SCHEMA)(sanitize_text(old), sanitize_text(new))


def compare_versions(
    old: Column | str, new: Column | str, section_cells: int = SECTION_CELLS
) -> Column:
    """Diff two texts by subtracting their fingerprints.

    If decoding fails, both sketches are rebuilt at double the size until it succeeds. The struct
    holds `old_fingerprint` and `new_fingerprint`, the sorted digests of the `removed` and `added`
    paragraphs, the number of `cells` needed, and `likeness`: the Jaccard similarity of the two
    versions' paragraphs, or 1 if both are null or blank.
    """

    def compare(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        versions = _hash_paragraphs(old_texts), _hash_paragraphs(new_texts)
        is_pending = np.ones(len(old_texts), bool)
        cells = np.zeros(len(old_texts), np.int32)
        all_removed, all_added, size = [], [], section_cells
        while is_pending.any():
            rows = np.flatnonzero(is_pending)
            before, after = (
                _build_sketches(version.of_rows(is_pending), len(rows), size)
                for version in versions
            )
            if size == section_cells:
                initial_before, initial_after = before, after
            removed, added, is_decoded = _peel(before - after)
            all_removed.append(removed.of_rows(is_decoded).renumbered(rows[is_decoded]))
            all_added.append(added.of_rows(is_decoded).renumbered(rows[is_decoded]))
            is_pending[rows[is_decoded]], cells[rows], size = (
                False,
                SECTIONS * size,
                2 * size,
            )
        return struct_array(
            old_fingerprint=_serialize_sketches(initial_before),
            new_fingerprint=_serialize_sketches(initial_after),
            cells=cells,
            **_build_diff(
                initial_before, _Digests.joined(all_removed), _Digests.joined(all_added)
            ),
        )

    schema = (
        f"old_fingerprint string, new_fingerprint string, cells int, {_DIFF_SCHEMA}"
    )
    return chunked_udf(compare, schema)(sanitize_text(old), sanitize_text(new))


@dataclass(frozen=True)
class _Digests:
    """Paragraph digests, each with the index of its row in the chunk."""

    rows: np.ndarray
    values: np.ndarray

    @classmethod
    def joined(cls, parts: list["_Digests"]) -> "_Digests":
        return cls(
            np.concatenate([x.rows for x in parts]),
            np.concatenate([x.values for x in parts]),
        )

    def where(self, selection: np.ndarray) -> "_Digests":
        return _Digests(self.rows[selection], self.values[selection])

    def renumbered(self, row_mapping: np.ndarray) -> "_Digests":
        return _Digests(row_mapping[self.rows], self.values)

    def of_rows(self, row_mask: np.ndarray) -> "_Digests":
        """Return the digests of the rows selected by `row_mask`, reindexing those rows from 0."""
        return self.where(row_mask[self.rows]).renumbered(np.cumsum(row_mask) - 1)

    def distinct(self) -> "_Digests":
        """Deduplicate the digests within each row, sorting by row and then by signed value."""
        ordered = self.where(np.lexsort([self.values.view(np.int64), self.rows]))
        return ordered.where(runs(ordered.rows, ordered.values)[0])

    def as_lists(self, n_rows: int) -> pa.Array:
        return list_array(
            self.values.view(np.int64), np.bincount(self.rows, minlength=n_rows)
        )


def _hash_paragraphs(texts: pa.Array) -> _Digests:
    """Hash each paragraph, seeding by occurrence number so that duplicates within a text get distinct digests."""
    values, counts = [], []
    for text in texts.cast(pa.binary()).to_pylist():
        seen = Counter()
        for paragraph in filter(None, map(bytes.strip, text.split(b"\n"))):
            values.append(xxhash.xxh64_intdigest(paragraph, seen[paragraph] << 32))
            seen[paragraph] += 1
        counts.append(seen.total())
    return _Digests(
        lengths_to_parent_indices(np.array(counts)), np.array(values, np.uint64)
    )


def _build_sketches(digests: _Digests, n_rows: int, section_cells: int) -> np.ndarray:
    """Build one IBLT per row, with axes (row, section, cell, sum). Sums wrap on overflow."""
    tables = np.zeros((n_rows, SECTIONS, section_cells, 3), np.uint64)
    _update_cells(np.add, tables, digests)
    return tables


def _update_cells(operation: np.ufunc, tables: np.ndarray, digests: _Digests) -> None:
    hashes = splitmix64(digests.values)
    entries = np.column_stack([np.ones_like(hashes), digests.values, hashes])
    for section in range(SECTIONS):
        hashes = splitmix64(hashes)
        operation.at(
            tables,
            (digests.rows, section, (hashes % tables.shape[2]).astype(np.int64)),
            entries,
        )


def _peel(tables: np.ndarray) -> tuple[_Digests, _Digests, np.ndarray]:
    """Decode `tables` in place by peeling pure cells (those holding a single digest) until none remain.

    Returns the digests with positive counts, those with negative counts, and a mask of fully decoded tables.
    """

    def find_pure_digests(cells: np.ndarray, rows: np.ndarray) -> _Digests:
        row, section, cell = np.nonzero(cells[..., 0] == 1)
        _, values, checksums = cells[row, section, cell].T
        return (
            _Digests(rows[row], values)
            .where(splitmix64(values) == checksums)
            .distinct()
        )

    positive, negative, rows = [], [], np.arange(len(tables))
    # In a valid table, each peeled cell permanently removes one digest, which bounds the iterations.
    for _ in range(tables[0].size):
        positive.append(find_pure_digests(tables[rows], rows))
        negative.append(find_pure_digests(tables[rows] * _MINUS_ONE, rows))
        _update_cells(np.subtract, tables, positive[-1])
        _update_cells(np.add, tables, negative[-1])
        if not len(rows := np.union1d(positive[-1].rows, negative[-1].rows)):
            break
    return (
        _Digests.joined(positive),
        _Digests.joined(negative),
        ~tables.any(axis=(1, 2, 3)),
    )


def _build_diff(
    old_tables: np.ndarray, removed: _Digests, added: _Digests
) -> dict[str, pa.Array]:
    n_rows = len(old_tables)
    n_old = old_tables[:, 0, :, 0].sum(axis=1).astype(np.int64)
    n_intersection = n_old - np.bincount(removed.rows, minlength=n_rows)
    n_union = n_old + np.bincount(added.rows, minlength=n_rows)
    return {
        "likeness": pa.array(
            np.divide(n_intersection, n_union, out=np.ones(n_rows), where=n_union > 0)
        ),
        "removed": removed.distinct().as_lists(n_rows),
        "added": added.distinct().as_lists(n_rows),
    }


def _serialize_sketches(tables: np.ndarray) -> pa.Array:
    return pa.array(
        [base64.b64encode(table) for table in tables.astype("<u8")], pa.string()
    )


def _deserialize_sketches(
    fingerprints: pa.Array, section_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Parse the output of `_serialize_sketches`, returning the tables and a validity mask."""
    tables = np.zeros((len(fingerprints), SECTIONS, section_cells, 3), np.uint64)
    is_valid = np.ones(len(tables), bool)
    for row, encoded in enumerate(fingerprints.to_pylist()):
        try:
            tables[row] = np.frombuffer(base64.b64decode(encoded), "<u8").reshape(
                tables.shape[1:]
            )
        except ValueError:
            is_valid[row] = False
    return tables, is_valid
