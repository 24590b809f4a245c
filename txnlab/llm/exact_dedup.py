"""Exact deduplication using content-defined chunking. No Python runs on executors.

Chunk boundaries depend on content, so identical passages produce identical chunks at any offset.
Chunks are shuffled once to check for hash collisions. Documents are then compared by their recipes
(ordered lists of chunk IDs), which are about 1% of the document size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlab.llm.frames import document_key, let, salted_join, materialize, text_or_empty
from txnlab.schemas import require_columns
from txnlab.sources.workspace import scratch_dir

PHRASES_PER_CHUNK = 16

# A phrase ends at the next sentence terminator or newline, or after 256 characters.
_PHRASE_PATTERN = r"(?s)[^.!?\n。]{0,255}+.|.+"

# Force a boundary at this interval to cap the number of phrases per chunk.
_MAX_PHRASES = 256

_VARIANTS_SCHEMA = "array<struct<position:int,variant:int>>"


def split_content_defined_chunks(
    text: Column, phrases_per_chunk: int = PHRASES_PER_CHUNK
) -> Column:
    """Split text after each phrase whose hash is divisible by ``phrases_per_chunk``.

    Concatenating the chunks reproduces the text. Empty text yields one empty chunk.
    """

    def chunk_phrases(phrases: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            is_hash_boundary = (
                F.xxhash64(F.get(phrases, index - 1)) % phrases_per_chunk == 0
            )
            return (index % _MAX_PHRASES == 0) | is_hash_boundary

        def build_chunks(boundaries: Column) -> Column:
            def build_chunk(start: Column, index: Column) -> Column:
                end = F.coalesce(F.get(boundaries, index + 1), F.size(phrases))
                return F.concat_ws("", F.slice(phrases, start + 1, end - start))

            return F.transform(boundaries, build_chunk)

        indices = F.sequence(F.lit(0), F.greatest(F.size(phrases) - 1, F.lit(0)))
        return let(F.filter(indices, is_boundary), build_chunks)

    return let(F.regexp_extract_all(text, F.lit(_PHRASE_PATTERN), 0), chunk_phrases)


def build_chunk_recipes(
    docs: DataFrame, phrases_per_chunk: int = PHRASES_PER_CHUNK, hash_bits: int = 64
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_sha256`` and a ``recipe`` unique to its text.

    A chunk ID consists of the chunk's hash and a variant number that resolves hash collisions.
    A recipe holds the ordered ``hashes`` and the ``variants`` of any colliding chunks, so the
    result is exact regardless of ``hash_bits``.
    """
    require_columns(docs, ["doc_id", "text"])

    def hash_chunk(chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - hash_bits)

    key = document_key().alias("key")
    chunks = split_content_defined_chunks(text_or_empty(), phrases_per_chunk)
    recipes = docs.select(
        key,
        F.sha2(text_or_empty(), 256).alias("text_sha256"),
        F.transform(chunks, hash_chunk).alias("hashes"),
    )
    occurrences = docs.select(key, F.posexplode(chunks).alias("position", "chunk"))
    occurrences = occurrences.withColumn("hash", hash_chunk(F.col("chunk")))

    with scratch_dir(docs.sparkSession) as temp_dir:
        chunks_per_hash = (
            occurrences.select("hash", "chunk").distinct().groupBy("hash").count()
        )
        collisions = materialize(
            chunks_per_hash.filter("count > 1").select("hash"), "ambiguous", temp_dir
        )
        if collisions.isEmpty():
            recipes = recipes.withColumn("variants", F.lit(None).cast(_VARIANTS_SCHEMA))
        else:
            colliding_chunks = materialize(
                occurrences.join(collisions, "hash", "left_semi"), "doubtful", temp_dir
            )
            recipes = recipes.join(
                _resolve_hash_collisions(colliding_chunks), "key", "left"
            )
        recipe = F.struct("hashes", "variants").alias("recipe")
        return materialize(
            recipes.select("key.doc_id", "text_sha256", recipe), "recipes"
        )


def find_exact_duplicates(
    docs: DataFrame, phrases_per_chunk: int = PHRASES_PER_CHUNK, hash_bits: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    The largest ID in each group of identical texts is kept. Null and empty texts form one group.
    Duplicate rows each count toward ``group_size`` and get the same result. A null ID is kept only
    if all IDs in its group are null. Other columns are ignored. Empty input yields empty output.
    """
    recipes = build_chunk_recipes(docs, phrases_per_chunk, hash_bits)
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicate_groups = materialize(groups.filter("group_size > 1"), "copied-recipes")
    joined = salted_join(
        recipes, duplicate_groups, "recipe", "group_size", F.col("doc_id"), "left"
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def _resolve_hash_collisions(occurrences: DataFrame) -> DataFrame:
    """Assign variant numbers to distinct chunks that share a hash and collect them per document."""
    chunk_counts = occurrences.groupBy("hash", "chunk").count()
    variant = F.row_number().over(Window.partitionBy("hash").orderBy("chunk"))
    chunk_variants = chunk_counts.select("chunk", "count", variant.alias("variant"))
    return (
        salted_join(
            occurrences, chunk_variants, "chunk", "count", F.struct("key", "position")
        )
        .groupBy("key")
        .agg(
            F.array_sort(F.collect_set(F.struct("position", "variant"))).alias(
                "variants"
            )
        )
    )
