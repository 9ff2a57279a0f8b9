"""Aligned tokens against plain loops over every text."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from pricelake.llm.alignment import align_tokens, terminals
from pricelake.session import import_on_workers


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_groups(text, a, b):
    """Groups of (a ids, b ids), found by walking through both tokenizers' ends."""
    if not text:
        return []
    found = a.encode(" " + text, add_special_tokens=False)
    ids_a, ids_b = found.ids, b.encode(text)
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, b.id_to_piece(ids_b), strict=True)] if ids_b else []
    if b"".join(bytes_b) != (" " + text).encode():
        return []
    from tokenizers.pre_tokenizers import ByteLevel

    assert set("".join(found.tokens)) <= set(ByteLevel.alphabet())
    ends_a, ends_b = np.cumsum([len(t) for t in found.tokens]).tolist(), np.cumsum(list(map(len, bytes_b))).tolist()
    out, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
        out.append((ids_a[i:k], ids_b[j:m]))
        i, j = k, m
    return out


def plain(texts, paths):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    found = [plain_groups(t, a, b) for t in texts]
    links = [Counter((x, y) for g, h in groups for x in g for y in h) for groups in found]
    counts = Counter(p for own in links for p in own)
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for groups, own in zip(found, links, strict=True):
        text = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        yield (
            sum(len(g) for g, _ in groups),
            sum(len(h) for _, h in groups),
            len(groups),
            sum(own.values()),
            sum(n for p, n in own.items() if counts[p] == best[p[0]]),
            sum(n * counts[p] for p, n in own.items()),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
        )


def test_equals_plain_loops(spark, paths, monkeypatch):
    import_on_workers(spark)
    draw = random.Random(5)
    bits = ["the", "of", "token", "izer", "é", "日本語", "\n", "\t", " ", "  ", ", ", "<s>", "</s>", "<|endoftext|>", "123", "2024", "'s", ".", "　", "🙂", "Straße", "<0x0A>", "\r\n", "aaaaaaaaaaaaa"]
    texts = [None, "", " ", "a", "a ▁ b", "x" * 3000 + " end", "the the the", "the the the"]
    texts += ["".join(draw.choice(bits) for _ in range(draw.randint(1, 60))) for _ in range(150)]
    monkeypatch.setattr("pricelake.llm.alignment.COMMON", 300)  # so that common and other pairs both occur
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, pairs string")
    got = align_tokens(docs, *paths).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == list(plain(texts, paths))
    assert align_tokens(docs.limit(0), *paths).count() == 0


def test_terminals_of_long_groups():
    a, b = np.array([2, 4, 6, 8, 9, 12]), np.array([1, 3, 5, 7, 9, 10, 12])
    last_a, last_b = terminals(a, b)
    assert last_a.tolist() == [4, 4, 4, 4, 4, 6] and last_b.tolist() == [4, 4, 4, 4, 4, 6, 6]
