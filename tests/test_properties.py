"""Laws of the text rules over generated strings (one Spark job per example batch)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.functions.embed import hash_embed
from marquee.functions.text import normalize_text

TEXT = st.text(alphabet=st.sampled_from(list("abcXYZ 12\t\n 　éß-_.!😀")), max_size=40)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_normalize_is_idempotent_and_spaceless(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(normalize_text("t").alias("n"))
    for r, t in zip(once.select("n", normalize_text("n").alias("nn")).collect(), texts):
        assert r["n"] == r["nn"]
        assert not any(ch.isspace() for ch in r["n"])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(["Up", "heat", "JAWS", "x1", "ém"]), max_size=6), min_size=1, max_size=20))
def test_hash_embedding_ignores_case_and_word_order(spark, docs):
    rows = [(" ".join(d), " ".join(reversed(d)).upper()) for d in docs]
    df = spark.createDataFrame(rows, "a string, b string")
    for r, d in zip(df.select(hash_embed("a").alias("va"), hash_embed("b").alias("vb")).collect(), docs):
        assert list(r["va"]) == list(r["vb"])
        assert sum(r["va"]) == len(d)
