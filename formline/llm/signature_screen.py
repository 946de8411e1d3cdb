"""Filter out documents that share too few signatures to have a near-duplicate, which is most of a corpus.

This is the only step of the join that shuffles data for every signature, so each entry is just 8 bytes:
a truncated signature and a truncated hash of its owner (document and band), packed into arrays by bin.
Truncated hashes can collide, but that only makes a signature appear shared or attributes it to an extra
owner, so there are no false negatives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.expressions import with_expressions, aliased_columns
from formline.llm.blocks import map_blocks
from formline.llm.documents import DOCUMENT_KEY, DOCUMENT_KEY_SCHEMA
from formline.llm.partenum import PartEnum, compute_shingle_sets
from formline.llm.words import combine, counts_to_offsets
from formline.operators.skew import key_hash, get_shuffle_partitions

# An entry uses 28 bits for the signature, enough to distinguish the million in a bin, and the rest for the owner id.
_ENTRIES_PER_BIN = 1 << 20
_OWNER_BITS = np.uint64(36)
_OWNER_MASK = np.uint64((1 << 36) - 1)


def compute_signature_stats(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return the `signatures` count and `must_share` threshold for each band of each non-empty shingle set."""

    def compute_block_stats(block: pa.RecordBatch) -> dict:
        sizes = compute_shingle_sets(block["text"], scheme.shingle_words)[1]
        bands = scheme.bands(sizes)
        key_columns = {name: block[name].take(bands["row"]) for name in DOCUMENT_KEY}
        return (
            bands
            | key_columns
            | {
                "n_shingles": sizes[bands["row"]],
                "owner": _compute_owner_ids(block, bands).view(np.int64),
            }
        )

    schema = f"{DOCUMENT_KEY_SCHEMA}, n_shingles bigint, owner bigint, signatures bigint, must_share bigint"
    return map_blocks(
        with_expressions(texts, key_hash=key_hash(DOCUMENT_KEY)),
        compute_block_stats,
        schema,
    )


def find_candidate_keys(
    texts: DataFrame, signature_stats: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return the `DOCUMENT_KEY` of every text that may share enough signatures in a band.

    `signature_stats` is the materialized output of `compute_signature_stats`.
    """
    total_signatures = signature_stats.agg(F.sum("signatures")).first()[0] or 0
    bins = max(total_signatures // _ENTRIES_PER_BIN, 4 * get_shuffle_partitions(texts))
    hashed = texts.select("text", *aliased_columns(key_hash=key_hash(DOCUMENT_KEY)))
    binned = map_blocks(
        hashed,
        partial(_build_bin_entries, scheme, bins),
        "bin int, entries array<bigint>",
    )
    shared_counts = binned.groupBy("bin").applyInArrow(
        _count_shared_signatures, "owner bigint, shared bigint"
    )
    shared_totals = shared_counts.groupBy("owner").agg(
        *aliased_columns(shared="sum(shared)")
    )
    return (
        signature_stats.join(shared_totals, "owner")
        .filter("shared >= must_share")
        .select(*DOCUMENT_KEY)
        .distinct()
    )


def _compute_owner_ids(
    block: pa.RecordBatch, columns: dict[str, np.ndarray]
) -> np.ndarray:
    doc_hashes = block["key_hash"].to_numpy().view(np.uint64)[columns["row"]]
    return combine(doc_hashes, columns["band"].astype(np.uint64)) & _OWNER_MASK


def _build_bin_entries(scheme: PartEnum, bins: int, block: pa.RecordBatch) -> dict:
    """Pack a block's signatures into bins, emitting each signature once per block to limit skew.

    Owners of a signature that repeats within the block get entries with signature 0, spread across all bins.
    """
    signature_columns = scheme.signatures(block["text"])
    order = np.argsort(signature_columns["signature"])
    signatures = signature_columns["signature"].view(np.uint64)[order]
    owner_ids = _compute_owner_ids(block, signature_columns)[order]
    is_repeated = _has_adjacent_duplicate(signatures)
    first_indices = np.unique(signatures, return_index=True)[1]
    distinct_entries = (
        signatures[first_indices] << _OWNER_BITS
        | np.where(is_repeated, 0, owner_ids)[first_indices]
    )
    entries = np.concatenate([distinct_entries, owner_ids[is_repeated]]).view(np.int64)
    partition_hashes = np.concatenate(
        [
            signatures[first_indices],
            combine(signatures[is_repeated], owner_ids[is_repeated]),
        ]
    )
    bin_ids = (partition_hashes >> np.uint64(32)) % np.uint64(bins)
    used_bins, bin_sizes = np.unique(bin_ids, return_counts=True)
    return {
        "bin": used_bins,
        "entries": pa.ListArray.from_arrays(
            counts_to_offsets(bin_sizes), entries[bin_ids.argsort()]
        ),
    }


def _count_shared_signatures(rows: pa.Table) -> pa.Table:
    entries = np.sort(
        rows["entries"].combine_chunks().flatten().to_numpy().view(np.uint64)
    )
    signatures = entries >> _OWNER_BITS
    owner_ids, counts = np.unique(
        entries[_has_adjacent_duplicate(signatures) | (signatures == 0)] & _OWNER_MASK,
        return_counts=True,
    )
    return pa.table({"owner": owner_ids.view(np.int64), "shared": counts})


def _has_adjacent_duplicate(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in a sorted array that equal an adjacent element."""
    equals_previous = np.zeros(len(sorted_values) + 1, bool)
    equals_previous[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return equals_previous[1:] | equals_previous[:-1]
