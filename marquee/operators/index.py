"""Vector index maintenance: typed metadata, validation, upsert and incremental load.

The index is a Parquet table ``(id, embedding, indexed_at)``.  An upsert never
rewrites the snapshot it reads: it writes a new snapshot folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.embed import DEFAULT_DIM, Encoder, embed
from marquee.functions.text import null_if_marker, parse_number, split_or_unknown
from marquee.operators.catalog import ROLES, distinct_ratings, pivot_roles
from marquee.sources.tables import persist_and_reload

NO_DESCRIPTION = "No description available."
UNKNOWN = "Unknown"

TYPED_COLUMNS = ("tconst", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
                 "runtimeMinutes", "numVotes", "genres", "averageRating") + ROLES + ("description",)

# Numeric metadata fields and their integer type; all are truncated toward zero.
_INT_FIELDS = (("startYear", "int"), ("endYear", "int"), ("runtimeMinutes", "int"),
               ("numVotes", "bigint"))


def _as_number(df: DataFrame, c: str):
    return parse_number(c) if dict(df.dtypes)[c] == "string" else F.col(c).cast("double")


def typed_metadata_with_rejects(catalog: DataFrame, scratch: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejects).  A non-null value that cannot be read as a number
    sends its row to the rejects with the failing column; nulls take defaults.

    With ``scratch`` the checked catalog is written once there, and both
    outputs read it, so the catalog is computed a single time.
    """
    numbers = {c: _as_number(catalog, c) for c, _ in _INT_FIELDS}
    numbers["averageRating"] = _as_number(catalog, "averageRating")
    typed_ints = {c: numbers[c].try_cast(t) for c, t in _INT_FIELDS}
    bad = [F.when(F.col(c).isNotNull() & (typed_ints[c] if c != "averageRating" else numbers[c]).isNull(),
                  F.lit(c))
           for c in [c for c, _ in _INT_FIELDS] + ["averageRating"]]
    checked = catalog.withColumn("_bad", F.filter(F.array(*bad), lambda x: x.isNotNull()))
    if scratch:
        checked = persist_and_reload(checked, scratch)
    rejects = (checked.where(F.size("_bad") > 0)
               .select("tconst", F.explode("_bad").alias("column")))
    good = checked.where(F.size("_bad") == 0)
    cols = {
        "tconst": F.coalesce(F.col("tconst"), F.lit(UNKNOWN)),
        "primaryTitle": F.coalesce(F.col("primaryTitle"), F.lit(UNKNOWN)),
        "originalTitle": F.coalesce(F.col("originalTitle"), F.lit(UNKNOWN)),
        "isAdult": F.coalesce(F.col("isAdult"), F.lit(False)),
        "genres": split_or_unknown("genres"),
        "averageRating": F.coalesce(numbers["averageRating"], F.lit(0.0)),
        "description": F.coalesce(F.col("description"), F.lit(NO_DESCRIPTION)),
    }
    for c, t in _INT_FIELDS:
        cols[c] = F.coalesce(typed_ints[c], F.lit(0).cast(t))
    for r in ROLES:
        cols[r] = split_or_unknown(r)
    typed = good.select(*[cols[c].alias(c) for c in TYPED_COLUMNS])
    return typed, rejects


def typed_metadata(catalog: DataFrame) -> DataFrame:
    return typed_metadata_with_rejects(catalog)[0]


def embedding_text(typed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Text to embed per title: its own non-empty description, else 'Title (Year)'.

    The raw description is used, not the typed default, so undescribed titles
    do not all embed the same placeholder.
    """
    raw = catalog.select("tconst", F.col("description").alias("_raw_description"))
    joined = typed.join(raw, "tconst", "left")
    fallback = F.concat(F.col("primaryTitle"), F.lit(" ("), F.col("startYear").cast("string"), F.lit(")"))
    text = F.when(F.col("_raw_description").isNotNull() & (F.col("_raw_description") != ""),
                  F.col("_raw_description")).otherwise(fallback)
    return joined.select("tconst", text.alias("text"))


# --- the vector log -------------------------------------------------------

def vector_reject_reason(embedding: str = "embedding", dim: int = DEFAULT_DIM):
    v = F.col(embedding)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    nonzero = F.exists(v, lambda x: x != 0)
    return (F.when(v.isNull(), F.lit("null"))
            .when(F.size(v) != dim, F.lit("dimension"))
            .when(~finite, F.lit("non-finite"))
            .when(~nonzero, F.lit("zero")))


def upsert_vectors_with_rejects(log: DataFrame, dim: int = DEFAULT_DIM) -> tuple[DataFrame, DataFrame]:
    """(current index, quarantined writes).

    Per id the valid write with the greatest ``indexed_at`` wins; invalid writes
    (null, wrong dimension, non-finite, all zero) never replace a vector.
    ``max_by`` reduces each id to one candidate per task before the shuffle,
    so the merge is independent of row order and partitioning, and merging
    the result with the log again changes nothing.
    """
    checked = log.withColumn("reason", vector_reject_reason("embedding", dim))
    rejects = checked.where(F.col("reason").isNotNull()).select("id", "indexed_at", "reason")
    valid = checked.where(F.col("reason").isNull())
    current = (valid.groupBy("id")
               .agg(F.max_by(F.struct("embedding", "indexed_at"), "indexed_at").alias("w"))
               .select("id", "w.embedding", "w.indexed_at"))
    return current, rejects


def upsert_vectors(log: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    return upsert_vectors_with_rejects(log, dim)[0]


def merge_snapshot(current: DataFrame, updates: DataFrame) -> DataFrame:
    """A new snapshot: ``current`` minus ids in ``updates``, plus ``updates``."""
    kept = current.join(updates.select("id"), "id", "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def anti_join_indexed(catalog: DataFrame, index: DataFrame, key: str = "tconst") -> DataFrame:
    """Catalog rows whose key is not an id of the index (exact, every id checked)."""
    ids = index.select(F.col("id").alias(key)).distinct()
    return catalog.join(ids, key, "left_anti")


def new_index_rows(typed: DataFrame, catalog: DataFrame, index: DataFrame,
                   encoder: Encoder | None = None, dim: int = DEFAULT_DIM) -> DataFrame:
    """Embed only titles not yet indexed: the anti join runs before the encoder.

    A title that landed more than once gives one row, with the greatest of its texts.
    """
    fresh = anti_join_indexed(typed, index)
    texts = embedding_text(fresh, catalog).groupBy("tconst").agg(F.max("text").alias("text"))
    return texts.select(F.col("tconst").alias("id"), "text",
                        embed("text", encoder, dim).alias("embedding"))


# --- bulk-load metadata and record sizes ------------------------------------

STRING_METADATA_FIELDS = ("title", "originalTitle", "startYear", "genres", "averageRating",
                          "numVotes") + ROLES


def string_metadata(basics: DataFrame, ratings: DataFrame, principals: DataFrame) -> DataFrame:
    """Eleven all-text, never-null metadata fields per basics row.

    Dump text is kept as it is; the marker ``\\N`` or a missing rating line
    gives ''.  Roles are the catalog's ','-joined id text, '' when none.
    """
    rated = basics.select("tconst", *[c for c in ("primaryTitle", "originalTitle", "startYear", "genres")],
                          *(["line_no"] if "line_no" in basics.columns else [])) \
        .join(distinct_ratings(ratings), "tconst", "left") \
        .join(pivot_roles(principals), "tconst", "left")
    text = {
        "title": null_if_marker("primaryTitle"),
        "originalTitle": null_if_marker("originalTitle"),
        "startYear": null_if_marker("startYear"),
        "genres": null_if_marker("genres"),
        "averageRating": F.col("averageRating"),
        "numVotes": F.col("numVotes"),
    }
    for r in ROLES:
        text[r] = F.col(r)
    extra = ["line_no"] if "line_no" in rated.columns else []
    return rated.select("tconst", *[F.coalesce(text[f], F.lit("")).alias(f) for f in STRING_METADATA_FIELDS],
                        *extra)


def metadata_json(fields=STRING_METADATA_FIELDS):
    """Compact JSON of the metadata struct, keys in field order."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]))


def record_bytes(dim: int = DEFAULT_DIM, fields=STRING_METADATA_FIELDS):
    """4 bytes per vector number plus the UTF-8 length of the compact JSON metadata."""
    return (F.lit(4 * dim) + F.octet_length(metadata_json(fields))).cast("bigint")


def payload_size(meta: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Per-record bytes and, on every row, the total in MiB.

    The total is one scalar aggregate (partial sums per task, one number at
    the end); only that number returns to the driver.
    """
    sized = meta.select("tconst", record_bytes(dim).alias("record_bytes"))
    total = sized.agg(F.sum("record_bytes")).first()[0] or 0
    return sized.withColumn("total_mib", F.lit(total / 1048576.0))
