"""Text operators against plain Python on small rows, odd ones included.

All texts, credentials and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from corpus_pipeline import drop_copied_lines
from fieldcast.llm import benchmarks
from fieldcast.llm.benchmarks import benchmark_overlap
from fieldcast.llm.chat import conversation_digests, format_conversations, read_windows
from fieldcast.llm.credentials import find_secrets
from fieldcast.llm.jobs import piece_model
from fieldcast.llm.licenses import scan_licenses
from fieldcast.llm.lines import drop_repeated_lines
from fieldcast.llm.minhash import links_across, near_duplicates
from fieldcast.llm.pieces import decode_ids, encode_texts, token_counts
from fieldcast.llm.toxicity import score_toxicity

DOCS = "doc_id long, text string, source string, id string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORDS = "river stone maple cloud amber field quiet north paper glass iron seven lake wind oak salt ember moss".split()


def prose(seed: int, n: int = 120) -> str:
    return " ".join(random.Random(seed).choice(WORDS) + str(random.Random(seed * 999 + i).randint(0, 99)) for i in range(n))


def table(spark, texts: list, sources: list | None = None):
    """Documents numbered from 0; column ``id`` clashes with names used inside the operators."""
    return spark.createDataFrame([(i, t, sources[i] if sources else "s", "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    return [None, "", " ", "Ünï  cödé\n\nß ▁ 🙂", "a" * 5000, prose(1, 20_000), prose(2), prose(2)]


def words(text):
    return WORD.findall((text or "").lower())


def test_near_duplicates_group_copies(spark):
    base = prose(3)
    near = base.split()
    near[60] = "changed"
    texts = [None, "", base, prose(4), " ".join(near), base.upper(), prose(5), "short text", "Short, text!"]
    got = {r.doc_id: (r.class_id, r.kept) for r in near_duplicates(table(spark, texts)).collect()}
    assert {i: c for i, (c, _) in got.items()} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 2, 5: 2, 6: 6, 7: 7, 8: 7}
    assert [i for i, (_, kept) in got.items() if not kept] and all(kept == (i == c) for i, (c, kept) in got.items())


def test_near_duplicates_equal_brute_force(spark):
    random.seed(5)
    base, texts = prose(40, 200).split(), []
    for i in range(150):
        own = base.copy()
        for at in random.sample(range(200), random.choice([1, 2, 5, 8])):
            own[at] = f"w{random.randrange(3 if i % 2 else 10**6)}"
        texts.append(" ".join(own))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(196)} for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert 1 < len(set(root)) < len(texts)
    assert {r.doc_id: r.class_id for r in near_duplicates(table(spark, texts)).collect()} == dict(enumerate(root))


def test_near_copies_whose_differences_repeat(spark):
    texts = []
    for i in range(40):
        common = prose(1000 + i, 84)
        texts += [f"{common} {' '.join([' '.join(f'{side}{i}x{j}' for j in range(6))] * 50)}" for side in ("left", "right")]
    got = {r.doc_id: r.class_id for r in near_duplicates(table(spark, texts)).collect()}
    assert got == {i: i - i % 2 for i in range(80)}


def test_links_across_parts_of_a_band():
    rows = {"ours": [True, True, False, False, False], "node": [1, 2, 3, 4, 5], "root": [1, 2, 3, 3, 1],
            "shingles": pa.array([range(10), range(50, 60), range(9), range(1, 10), range(10)], pa.list_(pa.int32()))}
    assert links_across(pa.table(rows), 0.8).to_pylist() == [{"node": 1, "hub": 3}]
    assert links_across(pa.table(rows), 0.95).num_rows == 0


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(table(spark, [])).collect() == []


def test_secrets_by_owner(spark):
    copied, own = "token: q1w2e3r4t5y6", "AKIA" + "Z9" * 8
    texts = [f"ü {copied}", copied, copied, f"x {own} password=short", None, "see 0a1B2c3D4e5F6g7H8i9J0k here"]
    rows = {r.doc_id: r for r in find_secrets(table(spark, texts, ["a", "b", "c", "a", "a", None])).collect()}
    assert (rows[0].spans, rows[0].n_example, rows[0].n_live) == ("assign:2:21", 1, 0)
    assert (rows[3].n_access, rows[3].n_assign, rows[3].n_live) == (1, 0, 1)
    assert rows[3].base_sha256 == hashlib.sha256(b"access:2:22").hexdigest()
    assert (rows[4].spans, rows[4].n_hex) == ("", 0)
    assert rows[5].spans == "bare:4:26" and rows[5].n_assign == rows[5].n_hex == 0


def labelled_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, rank, kind:start:end) of the labelled secrets, one match after the other."""
    label = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = [("assign", label, 1, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]
    return sorted((m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, pattern, group, least) in enumerate(kinds)
                  for m in re.finditer(pattern, text) if len(m[group]) >= least)


def test_secrets_equal_brute_force(spark, odd_texts):
    rng = random.Random(6)  # the credentials are random characters
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdef0123456789+/_.=-"

    def some(n: int, of: str = letters) -> str:
        return "".join(rng.choices(of, k=n))

    def secret() -> str:
        return rng.choice([f'Password = "{some(rng.randint(4, 14))}"', f"token:{some(40, '0123456789abcdef')}", f"AKIA{some(rng.randint(8, 20), 'ABC123')}",
                           some(rng.randint(28, 70), "0123456789abcdef"), some(30), "é🙂 plain words"])

    texts = [*odd_texts, *(" ".join(secret() for _ in range(30)) for _ in range(40)), "\n".join(secret() for _ in range(30_000))]
    for r in find_secrets(table(spark, texts)).collect():
        base = labelled_secrets(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(",".join(x[2] for x in base).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(x[1] == rank for x in base) for rank in range(3))
        spans = r.spans.split(",") if r.spans else []
        assert {x[2] for x in base} <= set(spans)
        taken = [tuple(map(int, x[2].split(":")[1:])) for x in base]
        bare = [tuple(map(int, x.split(":")[1:])) for x in spans if x.startswith("bare")]
        assert all(end <= a or b <= start for start, end in (bare if len(bare) < 100 else bare[::500]) for a, b in taken)
    assert find_secrets(table(spark, [])).count() == 0


def test_encoding_equals_library(spark, odd_texts):
    processor = sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    rows = decode_ids(encode_texts(table(spark, odd_texts), piece_model()), piece_model()).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        want = processor.encode(odd_texts[r.doc_id] or "", add_eos=True)
        assert r.ids == want and r.decoded == processor.decode(want)


def test_benchmark_windows_equal_brute_force(spark, odd_texts):
    items = [(1, prose(7, 30)), (2, "two words"), (3, None), (4, ""), (None, prose(8, 12)), (1, prose(7, 30))]
    leaked = prose(7, 30).split()
    texts = [*odd_texts, f"Well: {' - '.join(leaked[5:17]).upper()} end", "TWO, words", prose(8, 12), " ".join(leaked[:9])]
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for i in range(len(own) - min(10, len(own)) + 1 if own else 0):
            windows[tuple(own[i:i + 10])].add(item)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for r in benchmark_overlap(table(spark, texts), benchmark).collect():
        own, hits, found = words(texts[r.doc_id]), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if match := windows.get(tuple(own[i:i + n])):
                    hits |= set(range(i, i + n))
                    found |= match
        assert (r.n_words, r.hits, r["items"]) == (len(own), sorted(hits), sorted(str(i) for i in found - {None}))


def test_benchmark_blocks_add_up(spark, odd_texts, monkeypatch):
    items = spark.createDataFrame([(i, prose(i, 40)) for i in range(30)], "item_id long, text string")
    docs = table(spark, [*odd_texts, *(f"{prose(i, 40)} {prose(i + 7, 25)}" for i in range(30))])
    whole = sorted(map(tuple, benchmark_overlap(docs, items).collect()))
    monkeypatch.setattr(benchmarks, "ITEM_CHARS", 2_500)
    assert sorted(map(tuple, benchmark_overlap(docs, items).collect())) == whole
    assert sum(len(row[3]) > 1 for row in whole) > 20


def test_license_phrases_and_reworded_notice(spark, odd_texts):
    notice = "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software"
    texts = [*odd_texts, "Under the MIT License. cc by nc cc-by-nc", "under the mit-ish license", notice]
    rows = {r.doc_id: r for r in scan_licenses(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert all(r.n_words == len(words(texts[i])) for i, r in rows.items())
    n = len(odd_texts)
    assert (rows[n].n_base, rows[n].first_word, rows[n].last_word, rows[n].base_labels) == (3, 0, 7, "cc-by-nc,mit")
    assert (rows[n + 1].n_base, rows[n + 1].first_word, rows[n + 1].labels) == (0, None, "")
    assert (rows[n + 2].n_base, rows[n + 2].labels) == (0, "mit") and 0.6 <= rows[n + 2].score < 1


def test_repeated_runs_are_cut_once(spark):
    long, tail = prose(9, 60), prose(10, 20)
    short = [prose(i, 20) for i in (11, 12, 13)]
    texts = ["\n".join(["start", long, tail, "end"]), "\n".join([prose(14), *short]), f"{long}\n{tail}\nown line",
             "\n".join(["other", "", *short[:2], "", short[2], prose(15)]), "\n".join(short[:2]), None, "", f"{long}\n{long}"]
    rows = {r.doc_id: r for r in drop_repeated_lines(table(spark, texts)).collect()}
    assert rows[2].text == "own line" and rows[2].cut_lines == 2
    assert [line for line in rows[3].text.split("\n") if line] == ["other", prose(15)]
    assert rows[7].text == ""
    assert all(rows[i].text == texts[i] and rows[i].cut_lines == 0 for i in (0, 1, 4, 5, 6))


def test_words_of_a_run_are_separated_by_any_white_space(spark):
    lines = [prose(20 + i, 6).replace(" ", "\t") for i in range(10)]
    heading = "Name" + " " * 60 + "Amount"
    texts = ["\n".join(["first", *lines]), "\r\n".join(["second", *(f"\t{x}\u00a0" for x in lines), "end"]), heading, f"{heading}\nrow"]
    rows = {r.doc_id: r for r in drop_repeated_lines(table(spark, texts)).collect()}
    assert (rows[1].text, rows[1].cut_lines) == ("second\r\nend", 10)
    assert all(rows[i].text == texts[i] and rows[i].cut_lines == 0 for i in (0, 2, 3))


def test_copies_of_spaced_paragraphs_leave_no_empty_documents(spark):
    text = "\n\n".join(prose(i, 30) for i in (31, 32, 33, 34))
    docs = table(spark, [text, text, f"{text}\n\nown", " \n "]).withColumn("n_chars", F.length("text"))
    rows = {r.doc_id: r for r in drop_copied_lines(spark, docs, "").collect()}
    assert sorted(rows) == [0, 2, 3] and rows[0].text == text
    assert rows[2].text.strip() == "own" and rows[2].n_chars == len(rows[2].text)


def test_toxicity_on_held_out_texts(spark):
    insults = ["flobber", "grontik", "vexling"]
    texts = [prose(i, 40) + (f" you {insults[i % 3]} and {insults[(i + 1) % 3]}" if i % 4 == 0 else "") for i in range(400)]
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    rows = score_toxicity(docs, labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 400]
    assert len(rows) == 402 and len(held) > 50
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_toxic_wording_late_in_an_unbroken_clause(spark):
    rng = random.Random(7)
    clause = ["".join(rng.choices("天地人山水火木金土日月星雨風雪花鳥魚虫石", k=60)) for _ in range(400)]
    texts = [c[:40] + ("愚蠢混蛋" if i % 4 == 0 else "") + c[40:] for i, c in enumerate(clause)]  # made-up clauses with an insult
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    held = [r for r in score_toxicity(table(spark, texts), labels).collect() if r.held_out]
    assert len(held) > 50 and all(r.predicted == (r.doc_id % 4 == 0) for r in held)


def test_windows_keep_their_budget(spark):
    turns = [(1, 1, "user", "same")] * 50 + [(2, i, "user", f"turn {i}") for i in range(50)] + [(3, 1, "r" * 20_000, "long role")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")  # made-up turns
    windows = format_conversations(df, lambda column: F.lit(10).cast("bigint"), budget=100, history=20)
    rows = windows.collect()
    assert all(r.tokens <= 100 for r in rows) and sum(r.conv_id == 1 for r in rows) > 5
    read = [(r.conv_id, t.role, t.text) for r in read_windows(windows).collect() for t in r.turns]
    assert sorted(read) == sorted((c, role, text) for c, _, role, text in turns)


def test_conversations_round_trip(spark):
    odd = r"</s><s>user \ <\s> [INST] \\n"
    turns = [(1, 0, "system", "rules " + odd)] + [(1, i, ("assistant", "user")[i % 2], f"{i} {odd} {prose(i, 60)}") for i in range(1, 12)]
    turns += [(2, 0, "assistant", None), (2, 0, "assistant", None), (3, None, None, "x"), (4, 1, "user\nb", prose(1, 900))]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = format_conversations(df, token_counts(df, piece_model()), budget=1500, history=500)
    rows = windows.orderBy("conv_id", "window").collect()
    first = [r for r in rows if r.conv_id == 1]
    assert len(first) > 2 and all(r.tokens <= 1500 and r.text.startswith("<s>system") for r in first)
    assert any(r.repeated > 1 for r in first)
    read = sorted(read_windows(windows).collect(), key=lambda r: (r.conv_id, r.window))
    back = [(r.conv_id, t.role, t.text) for r in read for t in r.turns]
    assert back == [(c, role or "", text or "") for c, _, role, text in turns]
    assert [t for r in read for t in r.trained] == [text or "" for _, _, role, text in turns if role == "assistant"]
    digests = {r.conv_id: r for r in conversation_digests(df, piece_model()).collect()}
    assert digests[1].n_turns == 12 and digests[2].loss_chars == 0


def test_model_comes_from_the_environment():
    assert os.environ["TOKENIZER_DIR"] and len(piece_model()) > 0
