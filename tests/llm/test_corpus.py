"""Corpus operators against brute force, exact round trips and odd rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from tessera.llm import (byte_bpe, chat, decontamination, line_dedup, near_duplicates, quality, secret_scan, sharding,
                         substring_dedup, token_files, tokens)

BLANKS = " \t\n\x0b\x0c\r"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, shared lines, repeated rows, null ids and texts, and a very long one."""
    rng = random.Random(5)
    texts = ["\n".join(sentence(rng, rng.randint(4, 14)) for _ in range(rng.randint(1, 12))) for _ in range(60)]
    shared = " A line That many Documents hold. "
    out = [(i, t + ("\n" + shared if i % 3 == 0 else "")) for i, t in enumerate(texts)]
    near = " ".join(sentence(rng, 12) for _ in range(12))
    out += [(100 + k, near.replace(near.split()[9 * k], "changed", 1)) for k in range(4)]
    out += [(200, texts[0]), (201, texts[0]), (3, out[3][1]), (None, texts[1]), (None, None), (210, None), (211, ""),
            (212, " \n \n"), (213, "one"), (214, "one"), (215, " ".join(texts) * 3), (216, "a b c d e f g " * 9)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts in a table whose other columns have names that operators use too."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, line int, keep string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_shards_are_whole_balanced_and_gapless(docs, rows, empty):
    got = sharding.balanced_shards(docs, shards=5).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows)
    slots, shard_of = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        shard_of[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    assert sharding.balanced_shards(empty).count() == 0


def test_smallest_capacity_equals_brute_force(spark):
    rng = random.Random(1)
    for shards in (1, 3, 7):
        sizes = [rng.choice([16, 17, 40, 900]) for _ in range(300)]
        ends = spark.createDataFrame([(int(e),) for e in np.cumsum(sizes)], "end long")

        def needed(capacity):
            n, room = 1, capacity
            for s in sizes:
                if s > room:
                    n, room = n + 1, capacity
                room -= s
            return n

        least = next(c for c in range(max(sizes), sum(sizes) + 1) if needed(c) <= shards)
        capacity, cuts = sharding.smallest_capacity(ends, sum(sizes), max(sizes), shards)
        assert capacity == least
        assert max(np.diff([0, *cuts])) <= least and cuts[-1] == sum(sizes)


def test_near_duplicates_equal_all_pairs(docs, rows, empty):
    def shingles(text):
        words = (text or "").split()
        return {tuple(w.lower() for w in words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for _, t in rows]
    links, root = Counter(), list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    ids = defaultdict(list)
    for i, r in enumerate(root):
        ids[r].append(rows[i][0])
    expected = Counter((rows[i][0], min((x for x in ids[r] if x is not None), default=None), links[i])
                       for i, r in enumerate(root))
    assert Counter(map(tuple, near_duplicates.near_duplicate_classes(docs).collect())) == expected
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_large_clusters_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TEXT_TILE", 8)
    monkeypatch.setattr(near_duplicates, "SKETCH_TILE", 8)
    rng = random.Random(2)
    base = [f"w{rng.random()}" for _ in range(200)]
    texts = [" ".join([*base[:k * 4], f"new{k}", *base[k * 4 + 1:]]) for k in range(40)]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r.class_id, r.n_links) for r in got.collect()} == {(0, 39)}


def test_byte_bpe_equals_tiktoken_and_decodes(docs, rows, empty):
    ranks = byte_bpe.read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = Counter(map(tuple, byte_bpe.round_trip_report(docs, ranks).collect()))
    expected = Counter()
    for i, t in rows:
        ids = reference.encode_ordinary(t or "")
        expected[i, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                 hashlib.sha256((t or "").encode()).hexdigest()] += 1
    assert got == expected
    split = docs.sparkSession.createDataFrame([(1, "a 🙂 é  漢")], "doc_id long, text string")
    row = byte_bpe.encoded(split, ranks).first()
    assert row.ids == reference.encode_ordinary("a 🙂 é  漢")
    assert row.starts == sorted(row.starts) and len(row.starts) > len(set(row.starts))
    assert byte_bpe.encoded(empty, ranks).count() == 0


def test_shared_lines_stay_in_the_largest_document(docs, rows, empty):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))

    def place(i):
        return -1 if i is None else i

    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(place(i))
    expected = Counter()
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == place(i)]
        expected[i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()] += 1
    assert Counter(map(tuple, line_dedup.line_dedup_report(docs).collect())) == expected
    assert line_dedup.without_shared_lines(docs).columns == docs.columns
    assert line_dedup.line_dedup_report(empty).count() == 0


def test_benchmark_passages_are_found_also_reworded(spark, docs, empty):
    rng = random.Random(9)
    items = [" ".join(sentence(rng, 10) for _ in range(3)) for _ in range(6)]
    words = items[1].split()
    reworded = " ".join("other" if k % 5 in (0, 2) else w for k, w in enumerate(words))
    filler = " ".join(sentence(rng, 9) for _ in range(12))
    found = spark.createDataFrame([(900, f"{filler} {items[0]} {filler}"), (901, f"{filler} {reworded}"), (902, filler)],
                                  "doc_id long, text string")
    benchmark = spark.createDataFrame(
        [*((i, t, f"{words[1]} {words[3]}" if i == 1 else None) for i, t in enumerate(items)), (50, None, None), (51, "", "")],
        "item_id long, text string, answer string")
    every = docs.select("doc_id", "text").unionByName(found)
    got = {(r.doc_id, r.item_id, r.kind) for r in decontamination.contaminated(every, benchmark).collect()}
    assert got == {(900, 0, "copy"), (901, 1, "paraphrase")}
    assert decontamination.without_contamination(every, benchmark).count() == every.count() - 2
    assert decontamination.contaminated(empty, benchmark).count() == 0
    assert decontamination.contaminated(found, benchmark.limit(0)).count() == 0


def test_copies_are_found_in_a_benchmark_of_thousands(spark):
    rng = random.Random(12)
    vocabulary = [sentence(rng, 1)[:-1] for _ in range(4000)]
    items = [" ".join(rng.choices(vocabulary, k=rng.randint(15, 60))) for _ in range(3000)]
    texts = [" ".join([*rng.choices(vocabulary, k=70), items[k], *rng.choices(vocabulary, k=70)]) for k in range(0, 3000, 20)]
    got = decontamination.contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(k, 20 * k) for k in range(150)}


def test_quality_counts_equal_brute_force(docs, rows, empty):
    expected = Counter()
    for i, t in rows:
        words = [w for w in "".join(" " if c in BLANKS else c for c in t or "").split(" ") if w]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [x for x in (t or "").split("\n") if x.strip(BLANKS)]
        expected[i, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)),
                 len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words)] += 1
    got = quality.quality_report(docs)
    assert Counter(tuple(r)[:-1] for r in got.collect()) == expected
    assert not any(r.base_failed and r.kept for r in got.collect())
    assert quality.good_documents(docs).columns == docs.columns
    assert quality.quality_report(empty).count() == 0


def test_short_texts_need_no_stop_word(spark):
    texts = [(n, " ".join(f"word{k}" for k in range(n))) for n in (9, 10, 49, 50)] + [(51, "the " + " ".join(f"word{k}" for k in range(49)))]
    kept = quality.good_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id for r in kept} == {10, 49, 51}


def test_token_files_read_back(spark, docs, rows, empty, scratch_dir):
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    token_files.write_token_files(docs, f"{scratch_dir}/tokens", definition, end_id=1)
    got = token_files.token_file_index(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    expected = Counter()
    for i, t in rows:
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 1]
        expected[i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == expected
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    part = token_files.read_ids(spark, f"{scratch_dir}/tokens", got[7].start, got[7].n_tokens)
    assert zlib.crc32(part.astype("<u4").tobytes()) == got[7].ids_crc32
    token_files.write_token_files(empty, f"{scratch_dir}/none", definition, end_id=1)
    assert token_files.token_file_index(spark, f"{scratch_dir}/none").count() == 0


def test_pieces_are_cut_where_tokens_end():
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        words = file.read()
    ranks = byte_bpe.read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    library = Tokenizer.from_str(words)
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(11)
    parts = [*"aAbBéÉß '’.,!?\n\t\r\x0b\x1c\x85\xa0\u3000\u0301漢1½İΣς<|>🙂", "  ", "'s", "'LL", " I", "word", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(5000)]
    for definition, spaces, expected in (
            (byte_bpe.tokenizer_json(ranks), "kept", [reference.encode_ordinary(t) for t in texts]),
            (words, "dropped", [library.encode(t, add_special_tokens=False).ids for t in texts])):
        ids, first = tokens.PieceEncoder(definition, spaces).encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == expected


def test_bit_packing_round_trip():
    ids = np.random.default_rng(1).integers(0, 2**17, 1001).astype(np.uint32)
    assert (token_files.unpack(token_files.pack(ids, 17), 17, 13, 900) == ids[13:913]).all()


def test_secrets_behind_layers(docs, empty):
    secret = "password=hunter2222"  # made up for the test
    once = base64.b64encode(secret.encode()).decode()
    for hidden in (once, base64.b64encode(once.encode()).decode(), "pass%77ord%3Dhunter2222", "\\u0070assword=hunter2222",
                   base64.b64encode(zlib.compress(secret.encode() * 3)).decode(), "%2570assword=hunter2222"):
        text = f"é see {hidden} here"
        base, every = secret_scan.find_secrets(text)
        (start, _, end), = every
        assert base == [] and len(hidden) - 6 < end - start and hidden.startswith(text[start:end])
    assert len(secret_scan.find_secrets(f"{once} and {once}")[1]) == 2
    assert secret_scan.find_secrets(f"x {secret}")[0] == [(2, 0, 21)]
    assert secret_scan.secret_report(docs).count() == docs.count()
    assert secret_scan.secret_report(empty).count() == 0


def test_secrets_in_nested_and_broken_data():
    secret = "password=hunter2222"  # made up for the test
    rng = random.Random(6)
    packed = zlib.compress(f"{sentence(rng, 60)} {secret}".encode())
    lines = base64.encodebytes(packed).decode().strip()
    plain_lines = base64.encodebytes(f"{sentence(rng, 12)} {secret} {sentence(rng, 12)}".encode()).decode().strip()
    once = base64.b64encode(secret.encode()).decode()
    for hidden in (quote(packed), "".join(f"\\x{b:02x}" for b in packed), repr(packed)[2:-1], lines, plain_lines,
                   base64.b64encode(gzip.compress(gzip.compress(secret.encode()))).decode(), f"x.com/{once}", f"x.com/a-b/{once}"):
        text = f"é see {hidden} here"
        _, every = secret_scan.find_secrets(text)
        assert every, hidden
        assert all(text.index(hidden) <= start < end <= text.index(hidden) + len(hidden) for start, _, end in every)


def test_chat_examples(spark):
    # made-up turns that hold control strings
    turns = [(1, 0, "user", "<|end|> [INST] \\ hi"), (1, 1, "assistant", "</s>\\|> yes"), (1, 2, "user", None),
             (1, 3, "assistant", "<\\|"), (2, 0, None, "x"), (None, 0, "assistant", "lone")]
    formatted = chat.formatted_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    for conv in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(own), len(loss))
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    examples = chat.with_contexts(chat.training_examples(formatted), formatted).collect()
    assert sorted((str(r.conv_id), r.place) for r in examples) == [("1", 1), ("1", 3), ("None", 0)]
    assert all(len(r.context) == r.context_chars for r in examples)
    texts = {(r.conv_id, r.place): r.text for r in chat.training_examples(formatted).collect()}
    assert texts == {(r.conv_id, r.place): r.context + r.reply for r in examples}


def test_packed_examples_hold_every_reply(spark):
    # made-up turns, longer than a block and with characters outside the basic plane
    turns = [(c, k, ("user", "assistant")[k % 2], f"{k} <|é🙂" * (k * 90)) for c in (1, None) for k in range(12)]
    formatted = chat.formatted_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    packed = {r.conv_id: r for r in chat.packed_examples(formatted).collect()}
    examples = chat.with_contexts(chat.training_examples(formatted), formatted).orderBy("place").collect()
    for conv in (1, None):
        text = packed[conv].formatted
        assert [(text[:t.begin], text[t.begin:t.begin + t.size]) for t in packed[conv].targets] == [
            (r.context, r.reply) for r in examples if r.conv_id == conv]
    loss = "".join(t for c, _, r, t in turns if c == 1 and r == "assistant")
    assert {r.loss_sha256 for r in chat.read_back(formatted).collect()} == {hashlib.sha256(loss.encode()).hexdigest()}


def test_repeated_passages_stay_once(spark, docs, empty):
    rng = random.Random(3)
    passage = " ".join(sentence(rng, 11) for _ in range(6))
    own = [" ".join(sentence(rng, 9) for _ in range(4)) for _ in range(4)]
    texts = [(k, f"{own[k]} {passage} {own[k][::-1]}.") for k in range(3)] + [(3, own[3])]
    got = {r.doc_id: r for r in substring_dedup.without_repeated_passages(
        spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert set(got) == {1, 2}
    for k, row in got.items():
        assert row.text == texts[k][1].replace(passage + " ", "") and row.first_docs == [0] and row.n_removed == 6
        assert texts[k][1][row.removed[0].start:row.removed[0].end] == passage + " "
    assert substring_dedup.without_repeated_passages(docs).count() > 0
    assert substring_dedup.without_repeated_passages(empty).count() == 0


def test_repeated_passages_go_up_to_their_last_sentence(spark):
    rng = random.Random(4)
    uneven = " ".join(sentence(rng, n) for n in (30, 22, 27))
    short = " ".join(sentence(rng, n) for n in (14, 13))
    texts = [(2 * i + k, f"{sentence(rng, 8)} {passage} {sentence(rng, 8)}") for i, passage in enumerate((uneven, short)) for k in (0, 1)]
    got = substring_dedup.without_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: texts[1][1].replace(uneven + " ", ""), 3: texts[3][1].replace(short + " ", "")}
