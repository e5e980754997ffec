"""All stages of the corpus pipeline on documents made up for the test."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_documents_end_as_whole_sequences(spark, tmp_path):
    rng = random.Random(12)
    words = [a + b for a in "ba de ki lo mu na po ru sa te".split() for b in "lan mer nid pos rel sun tav vik wom zel".split()]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    clean = {i: prose(rng.randrange(80, 900)) for i in range(30)}
    item, secret = prose(40), "kJ8#pQ2z!x"  # a made-up credential
    texts = clean | {
        40: "too short",
        41: "again and again " * 60,
        50: clean[3],
        60: f"{prose(30)} {item} {prose(30)}",
        70: f"{prose(60)} pwd: {secret} {prose(60)}",
        71: None,
    }
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    sequences, documents = defaultdict(list), defaultdict(dict)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, ids))
        documents[r.doc_id][r.piece] = ids
    for parts in sequences.values():
        whole = []
        for offset, ids in sorted(parts):
            assert offset == len(whole)
            whole += ids
        assert len(whole) <= 2048
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = clean | {70: texts[70].replace(secret, "[secret]")}
    read = {i: encoder.decode([x for piece in sorted(own) for x in own[piece]][:-1]) for i, own in documents.items()}
    assert read == expected
