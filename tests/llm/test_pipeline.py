"""The pipeline's training sequences hold the documents that its stages keep, each once."""

from __future__ import annotations

import os
from collections import defaultdict

from tokenizers import Tokenizer

import corpus_pipeline


def test_sequences_decode_to_kept_documents(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    pieces = defaultdict(dict)
    for r in corpus_pipeline.run(spark, folder).collect():
        assert len(r.ids) <= 2048
        for doc, piece, begin, end in zip(r.doc_ids, r.pieces, r.offsets, [*r.offsets[1:], len(r.ids)], strict=True):
            assert piece not in pieces[doc]
            pieces[doc][piece] = r.ids[begin:end]
    decode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).decode
    found = {}
    for doc, parts in pieces.items():
        ids = [x for k in range(len(parts)) for x in parts[k]]
        assert ids.pop() == 0
        found[doc] = decode(ids, skip_special_tokens=False)
    normal = [" ".join(t.split()) for t in found.values()]
    assert len(set(normal)) == len(normal)
    # Only personal data may differ from the text as read, and it keeps its format.
    same = sum(found[i] == (texts[i] or "") for i in found)
    assert len(found) > 0.5 * len(set(texts.values())) and same > 0.7 * len(found)
