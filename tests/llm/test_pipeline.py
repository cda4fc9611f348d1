"""The corpus pipeline over a small folder.  All texts are made up for the tests."""

import corpus_pipeline
import sentencepiece
from marquee.llm.pieces import read_model

ITEM = " ".join(f"question{i}" for i in range(20))
SHARED = "This line stands at the end of many pages."


def test_all_stages(spark, tmp_path):
    def prose(a, words=60):
        return " ".join(f"the {a}{i} went home," for i in range(words))

    texts = {i: f"{prose(f'cat{i}x')}\n{SHARED}" for i in range(1, 9)}
    texts |= {20: texts[1].replace("went", "walked", 1), 21: texts[2], 30: f"{prose('long', 700)} {ITEM} {prose('dog', 5)}",
              40: "$$$ BUY!!! " * 40, 41: "$$$ WIN!!! " * 40, 42: "$$$ GET!!! " * 40, 50: None, 51: ""}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows + [rows[3]], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 40)) for i in (*range(1, 9), 20, 21, 40, 41, 42)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", ITEM)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id: r for r in found if r.text}
    assert len(kept) == len([r for r in found if r.text]) and set(kept) == {*range(1, 9), 30}
    assert "question" not in kept[30].text and kept[30].text.endswith("went home,")
    assert sum(SHARED in r.text for r in kept.values()) <= 1
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    assert all(r.tokens == library.encode(r.text) and r.n_chars == len(r.text) for r in kept.values())
