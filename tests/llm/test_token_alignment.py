"""Two tokenizers aligned, against a plain reading of their tokens."""

import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from tidewater.llm import token_alignment
from tidewater.llm.encoding import SpanMemory, tokenizer_file
from tidewater.llm.words import texts_of_strings


def _plain(texts):
    """(n_a, n_b, links as id pairs, groups) of every text, end by end."""
    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    byte_of = {c: bytes([i]) for i, c in enumerate(_byte_letters())}
    out = []
    for text in texts:
        whole = f" {text}".encode()
        ids_a = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [b"".join(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, b.id_to_piece(ids_b))]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            out.append((0, 0, [], ""))
            continue
        ends_a, ends_b = (np.cumsum([len(x) for x in side]).tolist() for side in (bytes_a, bytes_b))
        links, groups, last_a, last_b = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            i, j = ends_a.index(end) + 1, ends_b.index(end) + 1
            links.append((ids_a[i - 1], ids_b[j - 1]))
            groups.append(f"{','.join(map(str, ids_a[last_a:i]))}|{','.join(map(str, ids_b[last_b:j]))}")
            last_a, last_b = i, j
        out.append((len(ids_a), len(ids_b), links, ";".join(groups)))
    return out


def _byte_letters():
    """The character that stands for each byte, as the library itself writes it."""
    known = {}
    for letter in sorted(Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).get_vocab(), key=len):
        if len(letter) == 1:
            known[letter] = None
    printable = [chr(i) for i in (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))]
    rest = iter(sorted(set(known) - set(printable)))
    letters = [chr(i) if chr(i) in printable else next(rest) for i in range(256)]
    assert ByteLevel().decode([letters[ord("a")], letters[ord("\n")], letters[0xC3], letters[0xA9]]) == "a\né"
    return letters


def test_alignment_equals_a_plain_reading(spark):
    rng = random.Random(7)
    texts = [
        "", None, " ", "  ", "\n", "a", "word", " leading", "trailing  ", "two  spaces\n\nand lines\n", "tab\there", "a\t \nb c", "nbsp  x", "line sep y",
        "<|endoftext|> and <s> </s> <unk> <0x0A>", "under▁score", "naïve café Åsa 漢字 🎉🎉", "é don't it's", "\x00 zero \x1c x", "x" * 3000, "1234567 89,10.5",
        "rare ⟦⟧ ￿ signs", "word word word", "word word word", "\r\n windows \r\n", " a  b   c    d",
    ]
    texts += ["".join(rng.choices("ab é\n\t'sđ1.", k=rng.randrange(60))) for _ in range(400)]
    texts.append(" ".join("".join(rng.choices("etaoins", k=rng.randrange(1, 9))) for _ in range(3000)))
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string").repartition(4)
    got = {r["doc_id"]: r for r in token_alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).collect()}
    want = _plain(texts)
    times = Counter(link for _, _, links, _ in want for link in links)
    highest = defaultdict(int)
    for (_, b), n in times.items():
        highest[b] = max(highest[b], n)
    assert len(got) == len(texts)
    for i, (n_a, n_b, links, groups) in enumerate(want):
        best = sum(times[link] == highest[link[1]] for link in links)
        expected = (n_a, n_b, len(links), len(links), best, sum(times[link] for link in links), groups)
        assert tuple(got[i][c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")) == expected, texts[i]


def test_pieces_of_any_size_give_the_same_ends():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(0, 40))) for _ in range(2))
        for size in (1, 2, 3, 7, 100):
            at_a, at_b = token_alignment.common_ends(a, b, size)
            assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()


def test_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_a_small_memory_forgets_but_stays_right():
    rng = random.Random(2)
    memory = SpanMemory(lambda spans: [[ord(c) for c in s] for s in spans], np.dtype("H"), limit=2000)
    for _ in range(300):
        spans = ["".join(rng.choices("abc", k=rng.randrange(1, 7))) for _ in range(50)]
        texts = texts_of_strings(spans)
        ids, counts = memory.ids(texts.data, texts.bounds[:-1], texts.bounds[1:])
        assert counts.tolist() == [len(s) for s in spans] and "".join(map(chr, ids)) == "".join(spans)
