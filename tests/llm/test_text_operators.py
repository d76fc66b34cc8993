"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up rows.

All texts, keys, numbers and pages here are invented for the tests.
"""

from __future__ import annotations

import io
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from prospectlens.llm import (
    byte_pairs,
    chunks,
    grades,
    near_duplicates,
    neighbours,
    packing,
    pseudonyms,
    rules,
    secrets,
    token_files,
    warc,
)

ODD_TEXTS = [None, "", " ", "a", "a  b", "a   b\n\n\nc ", "\n a \n", "word " * 3000, "x" * 2000, "日本語 テキスト 😀", "it's 'so' <|endoftext|>"]
VOCABULARY = "the of and stone river green walks under quick seven lamp paper cloud north small".split()


def made_up_text(chance: random.Random, n: int) -> str:
    return " ".join(chance.choice(VOCABULARY) + str(chance.randrange(300)) for _ in range(n))


@pytest.fixture(scope="module")
def tokenizers_folder() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts, a repeated row, a row without an id, and a column with a name that operators use too."""
    rows = [(i, text, "own") for i, text in enumerate(ODD_TEXTS)] + [(3, "a", "own"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_ids_equal_those_of_whole_texts(tokenizers_folder, name):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_folder, name)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = [t for t in ODD_TEXTS if t is not None] + ["Été, café!! ΟΔΟΣ́ x́.", "\ra b\r\nc", "\x1c a \x1cb"]
    for text, ids in zip(texts, chunks.tokenizer_encoder(path).encode_all(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_byte_pairs_equal_the_library_and_decode(spark, documents, tokenizers_folder):
    import tiktoken

    path = os.path.join(tokenizers_folder, "byte_bpe_50k.tiktoken")
    ranks = byte_pairs.byte_pairs(path)._ranks
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.encode_and_decode(documents, path).collect()
    assert len(rows) == documents.count()
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(texts[row.doc_id])
        assert row.decoded.decode() == texts[row.doc_id]


def test_long_letter_runs_are_merged_in_parts(tokenizers_folder, monkeypatch):
    chance = random.Random(9)
    pairs = byte_pairs.byte_pairs(os.path.join(tokenizers_folder, "byte_bpe_50k.tiktoken"))
    runs = ["".join(chance.choices("กขคงจฉชซดตถทนบปผพฟมยรลวสหอ", k=chance.randrange(20, 160))) for _ in range(60)]  # made up
    together = pairs._encode_pieces(runs)
    monkeypatch.setattr(byte_pairs, "QUERY_IDS", 200_000)
    assert pairs._encode_pieces(runs) == together
    assert all(np.frombuffer(ids, "<u4").tolist() == pairs._merge_long(run.encode()) for run, ids in together.items())


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_ids_unpack_as_packed(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 640, dtype="u8").astype("<u4")
    assert (token_files.unpack_ids(token_files.pack_ids(ids, width), width) == ids).all()


def test_token_files_round_trip(spark, documents, tokenizers_folder, tmp_path):
    path = os.path.join(tokenizers_folder, "byte_bpe_50k.json")
    files = token_files.write_token_files(documents, path, end_id=2, folder=f"file://{tmp_path}")
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: (r.start, r.n_tokens))
    assert [r.doc_id for r in rows] == [None, *sorted([*range(len(ODD_TEXTS)), 3])]
    encoder, start = chunks.tokenizer_encoder(path), 0
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for row in rows:
        ids = encoder.encode(texts[row.doc_id]) + np.uint32(2).tobytes()
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens
    assert token_files.read_token_files(token_files.write_token_files(documents.limit(0), path, 2, f"file://{tmp_path}")).count() == 0


def test_packing_keeps_the_limits_and_every_token():
    chance = np.random.default_rng(3)
    limits = packing.Limits(tokens=64, segments=4, loss_tokens=40)
    sizes = [*chance.integers(1, 300, 200).tolist(), 1, 64]
    examples = [packing.Example(k, np.arange(n, dtype="<u4"), 0, int(chance.integers(0, n + 1))) for k, n in enumerate(sizes)]
    borne = {e.key: e.loss_from for e in examples}
    seen = Counter()
    for sequence in packing.pack(examples, limits):
        assert sum(n for _, _, n in sequence) <= 64 and len(sequence) <= 4
        assert sum(max(0, start + n - max(start, borne[e.key])) for e, start, n in sequence) <= 40
        seen.update((e.key, i) for e, start, n in sequence for i in range(start, start + n))
    assert seen == Counter((k, i) for k, n in enumerate(sizes) for i in range(n))


def test_short_examples_leave_no_padding(spark, tokenizers_folder):
    rows = spark.createDataFrame([(i, f"river walks {i % 7}") for i in range(3000)], "doc_id long, text string")
    pieces = packing.pack_texts(rows, os.path.join(tokenizers_folder, "word_bpe_49k.json"), 1)
    sizes = pieces.groupBy("sequence_id").agg(F.sum(F.octet_length("ids") / 4).cast("int").alias("n"), F.count("*").alias("pieces"))
    assert all(r.n & (r.n - 1) == 0 and r.n <= 2048 and r.pieces <= 64 for r in sizes.collect())


def test_packed_texts_hold_every_id_once(documents, tokenizers_folder):
    rows = packing.pack_texts(documents.where("doc_id <> 3"), os.path.join(tokenizers_folder, "word_bpe_49k.json"), 1).collect()
    for doc_id in {r.doc_id for r in rows}:
        pieces = sorted((r.start, len(r.ids) // 4, r.doc_tokens) for r in rows if r.doc_id == doc_id)
        assert [p[0] for p in pieces] == [0, *np.cumsum([p[1] for p in pieces])[:-1].tolist()]
        assert sum(p[1] for p in pieces) == pieces[0][2]


def test_rule_counts_against_brute_force(spark, documents):
    texts = [r.text for r in documents.collect()]
    chance = random.Random(5)
    texts += [" ".join(chance.choices("a b c d".split(), k=60)), "one # two\none # two\n\n \n*", "\x0b\x1c x\x85y"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in rules.with_counts(rows).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        signs = len(re.findall(r"[#*$%&|<>]", row.text or ""))
        expected = (len(words), sum(map(len, words)), signs, len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[name] for name in rules.COUNTS) == expected


def test_verdicts_do_not_depend_on_the_order_of_rules(spark, documents):
    judged = rules.judge(documents.select("doc_id", "text"))
    assert judged.count() == documents.count()
    assert judged.where("kept AND base_failed").count() == 0
    assert rules.judge(documents.limit(0).select("doc_id", "text")).count() == 0


def test_secrets_are_found_and_masked(spark, documents):
    chance = random.Random(4)
    ordinary = spark.createDataFrame([(i, made_up_text(chance, 200)) for i in range(50)], "doc_id long, text string")
    models = secrets.train_models(ordinary.unionByName(documents.select("doc_id", "text")))
    key, unnamed = "AKIA" + "Q7" * 8, "f9Kq2Zx7Lw4Tn8Vb3Rm6Yp1Hs5Jd0Gc"  # made up for this test
    text = f'café Token = "abc123def" {key} then {unnamed} thereafterunderstandings'
    spans = secrets.find_secrets(text, models)
    assert [(text[s:e], kind) for s, e, kind in spans] == [('Token = "abc123def', "assign"), (key, "access"), (unnamed, "random")]
    assert secrets.find_secrets("token=x: secret: yes, an ordinary text of the river2 and the stone", models) == []
    letters, short = "".join(chance.choices(secrets.ALPHABET[:52], k=24)), "".join(chance.choices(secrets.ALPHABET[:62], k=16))
    assert [k for _, _, k in secrets.find_secrets(f"{letters} or {short}", models)] == ["random", "random"]
    names = "theStoneOfRiver2WalksUnder river/walks/under/quick/Lamp paper-cloud-north-small-green"
    assert secrets.find_secrets(f"{names} 123e4567-e89b-12d3-a456-426614174000 {'x' * 90} 4485275742308327", models) == []
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    hidden = [r[0] for r in rows.select(secrets.masked(F.col("text"), models)).collect()]
    assert hidden == ['café [secret]" [secret] then [secret] thereafterunderstandings', None, ""]


def test_pseudonyms_keep_format_and_links(spark):
    texts = ["card 4485275742308327, +1 (017) 555-7713", "again 4485275742308327 not 4485275742308328", "10.0.0.1 on 2024-02-29 a.b@c.org", "999.1.1.1 2023-02-30", None, ""]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(pseudonyms.pseudonymised(F.col("text"), "k").alias("m"))
    made = [r.m for r in rows.collect()]
    card = re.search(r"\d{16}", made[0].text)[0]
    assert card in made[1].text and "4485275742308328" in made[1].text and card != "4485275742308327"
    digits = [int(c) for c in reversed(card)]
    assert sum(digits[::2] + [2 * d - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0
    assert re.fullmatch(r"[\d.]+ on \d{4}-\d\d-\d\d \w+@\w+\.invalid", made[2].text) and "10.0.0.1" not in made[2].text
    assert [m.text for m in made[3:]] == texts[3:] and made[2].n_values == 3


def test_phone_numbers_and_dates_keep_their_links(spark):
    forms = ["+10175557713", "+1 017 555 7713", "+1-017-555-7713", "+1 (017) 555-7713", "+44 20 7946 0958"]  # made up for this test
    dates = ["0001-01-01", "1899-12-31", "1900-01-01", "2099-08-05", "9999-12-31"]
    rows = spark.createDataFrame([(t,) for t in forms + dates], "text string").select(pseudonyms.pseudonymised(F.col("text"), "k").alias("m"))
    made = [r.m.text for r in rows.collect()]
    assert len({re.sub(r"\D", "", phone) for phone in made[:4]}) == 1 and made[0] != forms[0]
    for new, old in zip(made[:5], forms, strict=True):
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", old)
    assert all(phone.startswith("+1") for phone in made[:4]) and made[4].startswith("+44 ")
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\d", date) and date >= "0001" for date in made[5:]) and len(set(made[5:])) == 5


def test_dates_are_permuted_within_their_period(spark):
    days = spark.range(36_524).select(F.date_format(F.expr("date_sub(date'9999-12-31', int(id))"), "yyyy-MM-dd").alias("text"))
    made = days.select(pseudonyms.pseudonymised(F.col("text"), "k").getField("text").alias("text"))
    assert made.distinct().count() == days.count() and made.agg(F.max(F.length("text"))).first()[0] == 10


def test_cards_beside_other_numbers(spark):
    card, grouped = "4485275742308327", "4485 2757 4230 8327"  # made up for this test
    around = ["{} 12/27", "no 12 {}", "{} 123", "{}", "2024 {}", "{} 2024", "{} 10.0.0.1"]
    texts = [form.format(written) for written in (card, grouped) for form in around] + ["44852757 42308327", f"{card} {card}"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(pseudonyms.pseudonymised(F.col("text"), "k").alias("m"))
    made = [r.m for r in rows.collect()]
    changed = made[3].text
    in_groups = " ".join(changed[i : i + 4] for i in range(0, 16, 4))
    assert changed != card
    for new, written in ((made[:7], changed), (made[7:14], in_groups)):
        assert [m.text for m in new[:6]] == [form.format(written) for form in around[:6]]
        assert new[6].text.startswith(f"{written} ") and "10.0.0.1" not in new[6].text and new[6].n_values == 2
    assert [m.text for m in made[14:]] == [f"{changed[:8]} {changed[8:]}", f"{changed} {changed}"]


def test_digit_permutation_is_one_to_one(spark):
    digits = F.lpad(F.col("id").cast("string"), 3, "0")
    changed = {r[0] for r in spark.range(1000).select(pseudonyms.permuted_digits(digits, "k", "test")).collect()}
    assert len(changed) == 1000 and all(len(d) == 3 for d in changed)


def test_grades_of_held_out_documents(spark):
    chance = random.Random(11)
    spoil = ["", " blurgh", " ### |||"]  # made-up marks of the lower grades
    rows = [(i, made_up_text(chance, 40) + spoil[i % 3] * 3, i % 3) for i in range(900)]
    rated = spark.createDataFrame(rows, "doc_id long, text string, grade int").withColumn("grade", 2 - F.col("grade"))
    model = grades.train_grades(rated.where("doc_id < 600"), n_grades=3)
    assert (np.diff(model.thresholds) > 0).all()
    held_out = rated.where("doc_id >= 600").select("grade", model.predict(F.col("text")).alias("p")).collect()
    assert sum((r.p.top >= 0.5) == (r.grade == 2) for r in held_out) >= 285
    empty = grades.train_grades(rated.limit(0), n_grades=3)
    assert np.isfinite(empty.tails("anything")).all()


def test_near_duplicates_against_brute_force(spark, documents):
    chance = random.Random(2)
    texts = []
    for _ in range(25):
        base = made_up_text(chance, chance.randrange(30, 200)).split()
        texts.append(" ".join(base))
        for edits in (0, 1, 3):
            copy = list(base)
            for _ in range(edits):
                copy[chance.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    hashed = [near_duplicates.words(t) for t in texts]
    root = list(range(len(texts)))

    def find(i: int) -> int:
        return i if root[i] == i else find(root[i])

    for i in range(len(texts)):
        for j in range(i):
            a, b = (set(near_duplicates.shingles(hashed[k]).tolist()) for k in (i, j))
            if len(a & b) / len(a | b) >= 0.8:
                one, other = find(i), find(j)
                root[max(one, other)] = min(one, other)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: find(i) for i in range(len(texts))}
    odd = near_duplicates.near_duplicates(documents).collect()
    assert len(odd) == documents.count() and {r.class_id for r in odd if r.doc_id in (0, 1)} == {0}
    assert near_duplicates.near_duplicates(documents.limit(0)).count() == 0


def test_one_pair_joins_two_large_classes(spark):
    """Two stars of edited copies, whose centres are the only similar pair between them."""
    chance = random.Random(8)
    one = made_up_text(chance, 200).split()

    def edited(text: list[str], places: list[int]) -> list[str]:
        return [f"edit{chance.randrange(10**9)}" if i in places else word for i, word in enumerate(text)]

    other = edited(one, [20, 70, 120, 170])
    free = [i for i in range(5, 195, 10) if min(abs(i - k) for k in (20, 70, 120, 170)) >= 5]
    texts = [edited(centre, chance.sample(free, 3)) for centre in (one, other) for _ in range(250)]
    texts = [" ".join(text) for text in [*texts[:17], one, *texts[17:], other]]
    hashed = [near_duplicates.words(text) for text in texts]
    assert near_duplicates.similarity(hashed[17], hashed[-1]) >= 0.8
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.class_id for r in near_duplicates.near_duplicates(rows).collect()} == {0}


def test_components_in_memory_equal_those_of_joins(spark, monkeypatch):
    chance = random.Random(6)
    links = spark.createDataFrame([(chance.randrange(300), chance.randrange(300)) for _ in range(170)], "a long, b long")
    in_memory = {tuple(row) for row in near_duplicates.components(links).collect()}
    monkeypatch.setattr(near_duplicates, "LINKS_IN_MEMORY", 0)
    assert {tuple(row) for row in near_duplicates.components(links).collect()} == in_memory


def test_moved_passages_do_not_align():
    one = list(range(40))
    assert near_duplicates.aligned(one, one, 5) == 40
    assert near_duplicates.aligned(one, one[20:] + one[:20], 40) == 20
    assert near_duplicates.aligned(one, one[:10] + [99] + one[12:], 5) == 38


def test_nearest_neighbours_reach_the_recall(spark):
    chance = np.random.default_rng(1)
    vectors = chance.normal(size=(3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).toPandas()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(150), np.arange(150) * 20] = -np.inf
    best = {(q * 20, int(v)) for q, row in enumerate(scores) for v in np.argsort(-row)[:10]}
    assert len(found) == 1500 and len(best & set(zip(found.query_id, found.vec_id, strict=True))) >= 1350
    few = table.where("vec_id < 3 OR vec_id >= 5000")
    assert neighbours.nearest_neighbours(few, few.where("vec_id = 0"), k=10).count() == 2
    assert neighbours.nearest_neighbours(few.limit(0), few, k=10).count() == 0


def test_neighbours_of_single_numbers_and_ties(spark):
    table = spark.createDataFrame([(i, [float(i % 3 + 1)]) for i in range(30)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id IN (0, 2)"), k=3).orderBy("query_id", "rank").collect()
    assert [tuple(row) for row in found] == [
        *[(0, n, i, 3.0) for n, i in enumerate((2, 5, 8), 1)],
        *[(2, n, i, 9.0) for n, i in enumerate((5, 8, 11), 1)],
    ]


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 200
    pages = [(1, "http://a.example/x y", long), (7, None, long), (-3, "http://b.example", long), (4, "u", None), (5, "u", ""), (None, "u", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in warc.read_archives(warc.write_archives(table, f"file://{tmp_path}")).collect()}
    kinds = {k: (r.record_type, r.refers_to) for k, r in rows.items()}
    response = ("response", None)
    assert kinds == {1: ("revisit", 7), -3: ("revisit", 7), 7: response, 4: response, 5: response, None: response}
    assert all(rows[k].payload_bytes == len((html or "").encode()) for k, _, html in pages)


def test_damaged_archive_is_an_error():
    member = warc.page_record(1, "http://a.example", b"<p>made up</p>", None, "2025-01-01T00:00:00Z")
    assert next(warc.records(io.BytesIO(member))).payload == b"<p>made up</p>"
    content = zlib.decompress(member, 31).replace(b"made up", b"made on")
    with pytest.raises(ValueError, match="digest"):
        list(warc.records(io.BytesIO(zlib.compress(content, wbits=31))))
    for end in (-20, len(member) + 1, len(member) + 15):
        with pytest.raises(ValueError, match="ends within"):
            list(warc.records(io.BytesIO((member * 2)[:end])))
    bare = re.sub(rb"WARC-(?:Block|Payload)-Digest: .*?\r\n", b"", zlib.decompress(member, 31))
    assert next(warc.records(io.BytesIO(zlib.compress(bare, wbits=31)))).payload == b"<p>made up</p>"


def test_documents_differ_in_no_more_parities_than_shingles():
    chance = random.Random(2)
    for _ in range(50):
        text = made_up_text(chance, 60).split()
        other = text[: chance.randrange(60)] + made_up_text(chance, 5).split() + text[chance.randrange(60) :]
        one, two = (near_duplicates.labelled(near_duplicates.shingles(near_duplicates.words(" ".join(t)))) for t in (text, other))
        bits = near_duplicates.parities(one) ^ near_duplicates.parities(two)
        assert sum(int(b).bit_count() for b in bits.view("u8")) <= len(set(one.tolist()) ^ set(two.tolist()))
