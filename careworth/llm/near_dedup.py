"""Near-duplicate detection with SimHash (Charikar, 2002).

Texts are fingerprinted in a single pass, and only the fingerprints are shuffled.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, struct

from careworth.llm.corpus import (
    document_id,
    filter_kept_documents,
    map_texts,
    row_hash,
    row_tag,
)
from careworth.llm.hamming import find_spanning_edges
from careworth.operators.components import connected_components
from careworth.operators.joins import lookup_join
from careworth.operators.staging import stage

_SEED = 42
# Shingles of very long texts are processed in batches of this size.
_SHINGLE_BATCH_SIZE = 60_000


def simhash(text: str, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than one shingle
    is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``row_hash``, ``fingerprint``, ``component_id`` and ``kept`` for each row.

    All fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives.
    Each component keeps the row with the smallest ID and uses that as its ``component_id``, which
    is null only if all its IDs are null. Ties are broken by text hash, and identical rows get the
    same result. Null, empty and blank texts have fingerprint 0, which is matched like any other.
    """
    fingerprint = map_texts(partial(simhash, shingle_words=shingle_words), "LONG")
    rows = stage(
        documents.select(
            document_id(), row_hash(), row_tag(), fingerprint.alias("fingerprint")
        )
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_hash")
    distinct = stage(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        )
    )
    components = connected_components(find_spanning_edges(distinct, max_distance))
    # Most documents have no near duplicates, so leave them out of the lookup table.
    duplicates = stage(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("rows > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    canonical = duplicates.groupBy("component").agg(F.min("first").alias("keeper"))
    canonical = lookup_join(
        duplicates, canonical, ["component"], spread_by="fingerprint"
    )
    canonical_key = coalesce("keeper", sort_key)
    result_cols = {
        "component_id": canonical_key["doc_id"],
        "kept": canonical_key == sort_key,
    }
    joined = lookup_join(
        rows,
        canonical.select("fingerprint", "keeper"),
        ["fingerprint"],
        "left",
        spread_by="tag",
    )
    return joined.withColumns(result_cols).drop("tag", "keeper")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per component found by ``find_near_duplicates``, preserving all columns."""
    return filter_kept_documents(
        documents, find_near_duplicates(documents, shingle_words, max_distance)
    )
