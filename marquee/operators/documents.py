"""Second catalog source: titles + credits -> one clean text document per title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import blank_tokens, clean_list_literal, first_items

MISSING_TOKENS = ("NaN", "NA", "N/A")
DOC_TEXT = ("title", "type", "genres", "description", "actors", "characters", "actor_roles")


def rollup_credits(credits: DataFrame) -> DataFrame:
    """Per title id: names, characters and roles in credit order, joined by ', '.

    Each list skips only its own nulls (so the three can misalign) and keeps
    duplicates; a list without values is ''.  One grouping by title; the
    (ord, value) pairs are sorted inside each group.
    """
    def joined(c: str):
        pairs = F.array_sort(F.collect_list(F.struct("ord", c)))
        return F.array_join(F.transform(pairs, lambda p: p[c]), ", ").alias(c)

    return (credits.groupBy("id").agg(joined("name"), joined("character"), joined("role"))
            .select("id", F.col("name").alias("actors"), F.col("character").alias("characters"),
                    F.col("role").alias("actor_roles")))


def join_credits(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """One row per (title, credit); titles without credits appear once with nulls."""
    return (titles.select("id", "title")
            .join(credits.select("id", "ord", "name", "character", "role"), "id", "left"))


def join_back_rollup(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Each title with its rolled-up credit lists ('' when it has no credits)."""
    rolled = rollup_credits(credits)
    out = titles.join(rolled, "id", "left")
    return out.withColumns({c: F.coalesce(c, F.lit("")) for c in ("actors", "characters", "actor_roles")})


def blank_null_tokens(df: DataFrame, columns=("title", "type", "description", "genres"),
                      tokens=MISSING_TOKENS) -> DataFrame:
    """Null and whole-cell ``tokens`` become '' in ``columns``; other cells unchanged."""
    return df.withColumns({c: blank_tokens(c, tokens) for c in columns})


def fill_sentinels(df: DataFrame, columns=("release_year", "runtime"), sentinel: int = -1) -> DataFrame:
    """Null or NaN becomes ``sentinel``; other values truncate toward zero to int."""
    return df.withColumns({
        c: F.when(F.col(c).isNull() | F.isnan(c), F.lit(sentinel))
            .otherwise(F.col(c).try_cast("int")).cast("int")
        for c in columns})


def clean_genres(df: DataFrame, column: str = "genres") -> DataFrame:
    return df.withColumn(column, clean_list_literal(column))


def truncate_lists(df: DataFrame, columns=("actors", "characters"), n: int = 5) -> DataFrame:
    return df.withColumns({c: first_items(c, n) for c in columns})


def page_content(title="title", genres="genres", description="description", actors="actors"):
    """'Title: {t}. Genres: {g}. Description: {d}. Actors: {a}.' with values as is."""
    return F.concat(F.lit("Title: "), F.col(title), F.lit(". Genres: "), F.col(genres),
                    F.lit(". Description: "), F.col(description), F.lit(". Actors: "),
                    F.col(actors), F.lit("."))


def cleaned_documents(titles: DataFrame, credits: DataFrame, tokens=MISSING_TOKENS,
                      blank_columns=DOC_TEXT) -> DataFrame:
    """Titles with credit lists, cleaned genres, integer sentinels and blanked tokens."""
    docs = join_back_rollup(titles, credits)
    docs = clean_genres(docs)
    docs = fill_sentinels(docs)
    return docs.withColumns({c: blank_tokens(c, tokens) for c in blank_columns})


def filter_complete(docs: DataFrame, required=("title", "genres", "description", "actors")) -> DataFrame:
    """Keep rows where none of ``required`` is ''."""
    cond = F.lit(True)
    for c in required:
        cond = cond & (F.col(c) != "")
    return docs.where(cond)


DOCUMENT_COLUMNS = ("id", "title", "type", "runtime", "release_year", "genres", "actors",
                    "characters", "actor_roles", "description", "page_content")


def build_title_documents(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """One complete, clean text document per title of the second source."""
    docs = filter_complete(cleaned_documents(titles, credits))
    docs = truncate_lists(docs)
    return docs.withColumn("page_content", page_content()).select(*DOCUMENT_COLUMNS)


def render_page_content(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Page text of every title (no completeness filter), first five actors."""
    docs = cleaned_documents(titles, credits, blank_columns=("title", "genres", "description"))
    docs = truncate_lists(docs, columns=("actors",))
    return docs.select("id", page_content().alias("page_content"))


def chunk_rows(df: DataFrame, key: str, header, description: str = "description",
               size: int = 500, overlap: int = 100) -> DataFrame:
    """One row per description chunk: ``content = header + ' Description: ' + chunk``.

    Null or empty descriptions give no row; chunks are numbered from 0.
    """
    from marquee.functions.chunking import chunk_text
    pieces = df.select(key, header.alias("_header"),
                       chunk_text(description, size, overlap).alias("_chunks"))
    return (pieces.select(key, "_header", F.posexplode("_chunks").alias("chunk", "_text"))
            .select(key, F.col("chunk").cast("int"),
                    F.concat(F.col("_header"), F.lit(" Description: "), F.col("_text")).alias("content")))


def chunk_descriptions(titles: DataFrame, size: int = 500, overlap: int = 100) -> DataFrame:
    """Second-source descriptions in chunks, each under the title header."""
    return chunk_rows(titles, "id", F.coalesce(F.col("title"), F.lit("")), "description", size, overlap)
