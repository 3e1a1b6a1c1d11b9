"""Each stage of the corpus pipeline on made-up documents, and the packed result read back as text."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from leadspark.llm import packing

DOC = "doc_id long, text string, lang string, source string, n_chars int"


def test_stages_keep_clean_documents_and_result_can_be_decoded(spark, tmp_path):
    pick = random.Random(1)
    said = lambda letters, n: " ".join("".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(n))
    question = "A shop sells 12 red lamps and 7 blue lamps on Monday, so how many lamps does the shop sell on that day?"
    first, shared = said("abcdefg", 300), said("abcdefg", 70)
    texts = {1: first, 2: first + " end", 3: said("abcdefg", 90) + " " + shared, 4: said("abcdefg", 90) + " " + shared,
             5: said("abcdefg", 80) + " " + question, 6: said("uvwxyz", 100), 7: None, 8: "123 456"}
    rows = [(d, t, "xx" if d == 6 else "aa", "site", len(t or "")) for d, t in texts.items()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, DOC).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in DOC.split(", ")]
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(kept["language"]) == {1, 2, 3, 4, 5, 6}
    assert set(kept["near copies"]) == {1, 3, 4, 5, 6}
    assert kept["passages"][3] == texts[3] and kept["passages"][4].split() == texts[4].split()[:90]
    assert set(kept["benchmark"]) == {1, 3, 4, 6}
    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in packed} == {1, 3, 4, 6}
    for row in packed:
        assert row["ids"][-1] == packing.END_ID and len(row["ids"]) == row["length"]
        assert row["ids"][:-1] == tokens.encode(kept["benchmark"][row["doc_id"]], add_special_tokens=False).ids
