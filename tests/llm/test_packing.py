"""Packed windows hold every token once, in order, and little padding."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from specrail.llm.packing import WordEncoder, differencing, even_windows, pack_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Texts made up for the test: white space of all kinds, marks, a special token spelled out.
ODD = [None, "", " ", "a  b", "a   b", "\n a", "a\n b", "a \n b", "it's  ", "a ", "  a", "é\t\tü  ß\n\n x", "x <|endoftext|> 12,5 can't", "  y", "\x1c z", "日本 語"]


def ids_of(text):
    return Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids


def test_encoder_gives_the_tokenizers_own_ids():
    encoder = WordEncoder(FILE, remembered=5)
    for text in [*ODD, "a b c d e f g h", *ODD]:
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == ids_of(text), text


def test_windows_are_even_and_never_too_long():
    draw = random.Random(1)
    for n in (0, 1, 7, 300):
        sizes = [draw.choice([64, 64, draw.randrange(1, 2048)]) for _ in range(n)]
        groups = even_windows(sizes, 2048)
        sums = [sum(sizes[i] for i in g) for g in groups]
        assert sorted(i for g in groups for i in g) == list(range(n)) and max(sums, default=0) <= 2048
    assert sorted(sum([8, 7, 6, 5, 4][i] for i in g) for g in differencing([8, 7, 6, 5, 4], 2)) == [14, 16]


def test_pieces_make_up_the_documents(spark):
    draw = random.Random(2)
    texts = [*ODD, *(" ".join(draw.choice(["alpha", "beta,", "Gamma.", "delta\n"]) for _ in range(draw.choice([5, 300, 6000]))) for _ in range(60))]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(3, "again", 0), (None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    pieces = pack_documents(docs, FILE, 1, capacity=512).collect()
    windows, parts = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
        parts.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    for places in windows.values():
        assert [o for o, _ in sorted(places)] == np.cumsum([0, *(n for _, n in sorted(places))])[:-1].tolist()
        assert sum(n for _, n in places) <= 512
    assert len(parts) == len(rows)
    for i, text, _ in rows:
        ids = [*ids_of(text), 1]
        assert [x for _, part in sorted(parts[i, len(ids)]) for x in part] == ids
    assert sum(p.length for p in pieces) > 0.95 * 512 * len(windows)
    assert pack_documents(docs.limit(0), FILE, 1).count() == 0
