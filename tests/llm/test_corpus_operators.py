"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import collections
import os
import random
import re
import tracemalloc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ridelake.llm import bpe, main_text, mixing, near_duplicates, personal_data, quality_rules, token_files, topk, toxicity, url_filter

BYTES = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
WORDS = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
ODD = [None, "", " \n", "one", "a" * 3000, "Élan vital ½ ² 中文 👍 \x1c\xa0 é", "it's  the\n\n end<|endoftext|> x", "tab\tand\x0bmore "]


def documents(spark, texts):
    rows = [(i if i else None, t, "src" if i % 3 else None, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def prose(draw, n):
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(n))


def test_byte_pairs_match_the_library_and_round_trip(spark):
    draw = random.Random(1)
    parts = ["the", " of", "  ", "\n", "'s", "1", "é", "👍", "_", "ing", "x" * 40, "\t", "²"]
    texts = ODD + ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(300)]
    docs = documents(spark, texts)
    library = Tokenizer.from_file(BYTES)
    rows = bpe.decode_ids(bpe.encode_texts(docs, BYTES), BYTES).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    assert bpe.encode_texts(docs.limit(0), BYTES).count() == 0


@pytest.mark.parametrize("ids", [[], [5], [7] * 1024, [0, 2**32 - 1] * 700, list(range(3000)), [3] * 2000 + [49407]])
def test_token_file_bytes_round_trip(ids):
    ids = np.array(ids, np.uint32)
    file = token_files.TokenFile(token_files.file_bytes([None, 4, 9], [ids, ids[:0], ids[:3]]))
    assert file.doc_ids == [None, 4, 9] and file.ends.tolist() == [len(ids), len(ids), len(ids) + len(ids[:3])]
    whole = np.concatenate([ids, ids[:3]])
    assert (file.span(0, len(whole)) == whole).all() and (file.span(1020, 1030) == whole[1020:1030]).all()


def test_files_that_were_read_leave_no_ids_in_memory():
    ids = np.arange(200_000, dtype=np.uint32)
    file = token_files.TokenFile(token_files.file_bytes([4, None, 9], [ids[:70_000], ids[:0], ids[70_000:]]))
    tracemalloc.start()
    try:
        for _ in range(5):
            rows = token_files.file_documents(file, 11).to_pylist()
            assert [(r["doc_id"], r["start"], r["n_tokens"]) for r in rows] == [(4, 11, 70_000), (None, 70_011, 0), (9, 70_011, 130_000)]
            assert b"".join(r["ids"] for r in rows) == ids.tobytes()
        del rows
        assert tracemalloc.get_traced_memory()[0] < ids.nbytes
    finally:
        tracemalloc.stop()


def test_token_files_match_the_library(spark, tmp_path):
    docs = documents(spark, ODD + ["Same words", "Same words", "DON'T l'Été' «Straße», ª×÷·µ ÿ's x²3½ 'S", "İstanbul ŉ ǅ e\u0301 <|", "\x85a\u2028b\x7f\x1f'll''d"])
    files = token_files.write_token_files(docs, str(tmp_path / "ids"), WORDS, end_id=2)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids"), files).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(WORDS)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert [r.doc_id for r in rows] == [None, *range(1, len(texts))]
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]


def test_top_k_is_exact_with_ties_nulls_and_repeats(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in draw.integers(-3, 4, 6) / 4]) for i in range(900)]
    odd = [(None, [1.0] * 6), (1001, None), (1002, [float("nan")] * 6), (1003, [None] * 6), (1004, [float("inf")] * 6), (1005, [])]
    rows = topk.scaled_integers(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"))
    found = collections.defaultdict(list)
    for r in topk.top_k(rows, rows.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = {i: np.floor(256 * np.array(v)) for i, v in vectors}
    assert set(found) == set(range(0, 900, 50))
    for q, best in found.items():
        assert best == sorted(((i, int(whole[q] @ v)) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:5]


def near_duplicate_oracle(rows):
    sets, parent = [], list(range(len(rows)))
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                parent[top(i)] = top(j)
    lowest = collections.defaultdict(lambda: 10**9)
    for i, (doc, _) in enumerate(rows):
        lowest[top(i)] = min(lowest[top(i)], doc)
    return sorted((doc, len(s), lowest[top(i)] if s else doc) for i, ((doc, _), s) in enumerate(zip(rows, sets)))


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(3)
    texts = ["", " ", None, "one two", "One  two", "a b c d e"]
    passage = prose(draw, 40)
    for _ in range(12):
        text = prose(draw, draw.choice([8, 30, 90, 200])) + " " + passage * draw.randint(0, 1)
        texts.append(text)
        for _ in range(draw.randint(0, 6)):
            words = text.split()
            for _ in range(draw.randint(0, 4)):
                words[draw.randrange(len(words))] = prose(draw, 1)
            texts.append(" ".join(words))
            text = draw.choice([text, texts[-1]])
    rows = list(enumerate(texts, 1))
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, near_duplicates.near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id").collect()))
    wanted = near_duplicate_oracle(rows)
    assert found == wanted
    kept = near_duplicates.drop_near_duplicates(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({doc for doc, _, group in wanted if doc == group})


@pytest.mark.parametrize("at_once", [40, 1 << 20])
def test_clusters_split_into_their_true_links(monkeypatch, at_once):
    monkeypatch.setattr(near_duplicates, "SHINGLES_AT_ONCE", at_once)
    draw = random.Random(9)
    for size in (5, 60, 300) * 4:
        passage, texts = prose(draw, size), []
        for _ in range(8):
            words = (prose(draw, draw.choice([3, 30, 200])) + " " + passage).split()
            for _ in range(draw.randint(1, 7)):
                texts.append(" ".join(words))
                words[draw.randrange(len(words))] = "changed"
        rows = {near_duplicates._node_id(near_duplicates.shingle_set(t)): t for t in texts}
        batch = pa.RecordBatch.from_pydict({"node": [*rows, 1], "text": [*rows.values(), "another text of the same id"]})
        found = next(near_duplicates._verified(iter([batch]))).to_pydict()
        roots, groups = dict(zip(found["node"], found["root"])), {}
        wanted = {doc: group for doc, _, group in near_duplicate_oracle(list(enumerate(rows.values())))}
        for i, node in enumerate(rows):
            assert groups.setdefault(roots[node], wanted[i]) == wanted[i]
        assert len(groups) == len(set(wanted.values())) and len(roots) == len(rows)


def test_mix_meets_its_targets(spark):
    draw = random.Random(4)
    rows = [(i, draw.choice(["a", "b", "c", None]), prose(draw, draw.randint(0, 90))) for i in range(800)] + [(900, "d", "few words")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    first, again = (sorted(map(tuple, mixing.mix_sources(docs).select("doc.doc_id", "doc.source", "size", "target", "copies").collect())) for _ in range(2))
    assert first == again and len(first) == len(rows) and max(r[4] for r in first) <= 3
    taken, target = collections.Counter(), {}
    for _, source, size, wanted, copies in first:
        taken[source] += size * copies
        target[source] = wanted
    assert target["d"] == 6 and taken["d"] == 6
    for source, wanted in target.items():
        assert abs(taken[source] - wanted) <= 0.02 * wanted
    assert sum(target.values()) == pytest.approx(sum(r[2] for r in first))
    assert mixing.repeat_documents(docs).columns == docs.columns


def test_text_statistics_match_brute_force(spark):
    draw = random.Random(5)
    texts = ODD + [" ".join(draw.choices(["a", "b", "#c", "d\n", "\n\n", "ee"], k=draw.randint(0, 40))) for _ in range(200)]
    for row in quality_rules.text_statistics(documents(spark, texts).select("doc_id", "text").withColumn("copy", quality_rules.F.col("text"))).collect():
        text = row.copy or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 5)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_rules_find_planted_low_quality(spark):
    draw = random.Random(6)
    rows = [(i, " ".join(w + "***" * (i % 4 == 0) for w in prose(draw, 60).split())) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)], "doc_id long, quality int")
    assert all(r.kept == (r.doc_id % 4 != 0) for r in quality_rules.judge_quality(docs, labels).collect())
    assert quality_rules.judge_quality(docs, labels.limit(0)).where("not kept").count() == 0


def test_url_rules_and_verdicts(spark):
    urls = [None, "", "no scheme", "http://x.example.org/es/1", "http://Example.ORG/en/12?q=/", "https://a.com/fr/", "http://a.com/de/9#x", "http://evil-org/", "http://b.org", "http://n.net/a/b?c=1&d"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.filter_urls(pages).collect()}
    assert rows == {0: ("", "", None), 1: ("", "", None), 2: ("", "", None), 3: ("x.example.org", "/es/1", "example.org/es/"),
                    4: ("example.org", "/en/12", "example.org/en/1"), 5: ("a.com", "/fr/", "com/fr/"), 6: ("a.com", "/de/9", "com/de/"),
                    7: ("evil-org", "/", None), 8: ("b.org", "", None), 9: ("n.net", "/a/b", None)}


def test_toxicity_on_held_out_texts():
    draw = random.Random(7)
    # Made-up insults in made-up prose.
    text = lambda bad: " ".join(draw.choice(["zugvile", "brakont", "morfix"]) if bad and draw.random() < 0.05 else prose(draw, 1) for _ in range(150))
    model = toxicity.train([text(i % 3 == 0) for i in range(300)], [int(i % 3 == 0) for i in range(300)])
    right = [(model.score(text(bad)) >= 0.5) == bad for bad in (True, False) * 60]
    assert np.mean(right) > 0.95 and 0 <= model.score(None) < 0.5
    assert toxicity.train([], []).score("any") < 0.5


def test_personal_data_patterns_and_linked_words():
    # Made-up contact data.
    text = "ann@mail.example, 10.0.0.256 10.0.0.25.7, 4111 1111 1111 1111, 4111 1111 1111 1112, +1 (499) 555-6503"
    assert [(personal_data.KINDS[s.kind], text[s.start:s.end]) for s in personal_data.pattern_spans(text)] == [
        ("email", "ann@mail.example"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (499) 555-6503")]
    draw = random.Random(8)
    full = [f"call +1 ({draw.randint(200, 999)}) {draw.randint(200, 999)}-{draw.randint(1000, 9999)} or see section {draw.randint(1, 9)}" for _ in range(300)]
    field = personal_data.SkipChainField().fit([personal_data.candidate_words(t, personal_data.pattern_spans(t)) for t in full])
    text = "call +1 (499) 555-6503 now . later (499) 555-6503 again , section 4"
    base, every = field.spans(text)
    assert len(base) == 1 and [text[s.start:s.end] for s in every] == ["+1 (499) 555-6503", "(499) 555-6503"]


def test_main_text_on_unseen_layouts(spark):
    field = main_text.learn_blocks(main_text.training_pages())
    right = total = 0
    for html, labels in main_text.training_pages(80, seed=77):
        found = field.decode([f for _, f in main_text.page_blocks(html)])
        right, total = right + sum(a == b for a, b in zip(found, labels)), total + len(labels)
    assert right / total > 0.97
    page = ("<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><script>x('<p>')</script><p>First\n  line &eacute;.<p>Second<b> part</b>.</article>"
            "<div class=comments><p>Nice one, I think.</p></div><footer>&copy; me</footer>")
    pages = spark.createDataFrame([(1, page, "old"), (2, None, None), (3, "", None), (4, "<", "")], "page_id long, html string, text string")
    assert {r.page_id: r.text for r in main_text.extract_main_text(pages, field).collect()}[1] == "A & B\nFirst line é.\nSecond part."
    assert main_text.extract_main_text(pages, field).where("html is null and text = ''").count() == 1


def test_elements_with_many_open_ones_inside_are_closed():
    # Made-up pages.
    countries = "<select>" + "<option>Land" * 400 + "</select>"
    page = countries + "<article>" + "<p><b>Bold words." * 300 + f"</article><div class='{'px mt flex grid wrap gap row col dark '}comments'><p>Nice one.</div>"
    blocks = main_text.page_blocks(page)
    assert [t for t, _ in blocks] == ["Bold words."] * 300 + ["Nice one."]
    assert all("in article" in f for _, f in blocks[:300])
    assert "in article" not in blocks[300][1] and "named comments" in blocks[300][1]


@pytest.mark.parametrize("short", ["499 555 6503", "(499) 555-6503", "555 6503"])
def test_every_short_mention_of_a_number_is_found(short):
    # Made-up contact data.
    draw = random.Random(8)
    plain = [f"+1 {draw.randint(200, 999)} {draw.randint(200, 999)} {draw.randint(1000, 9999)} costs {draw.randint(100, 999)} or {draw.randint(100, 999)} {draw.randint(1000, 9999)} coins" for _ in range(300)]
    field = personal_data.SkipChainField().fit([personal_data.candidate_words(t, personal_data.pattern_spans(t)) for t in plain])
    text = "call +1 499 555 6503 now" + f" , later {short} or 731 2204 coins" * 40
    base, every = field.spans(text)
    assert len(base) == 1 and [text[s.start:s.end] for s in every] == ["+1 499 555 6503"] + [short] * 40


def test_large_clusters_are_verified_in_bounded_blocks(spark, monkeypatch):
    verified, most = near_duplicates._verified, 12_000

    def bounded(cluster: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(cluster)
        if sum(len(near_duplicates.shingle_set(t)) for b in batches for t in b.column("text").to_pylist()) > most:
            raise ValueError("a task holds too much of a cluster")
        yield from verified(iter(batches))

    monkeypatch.setattr(near_duplicates, "_verified", bounded)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3000, raising=False)
    draw = random.Random(10)
    copied, drifting = prose(draw, 200).split(), prose(draw, 200).split()
    texts = []
    for i in range(90):
        changed = list(copied)
        changed[draw.randrange(200)] = prose(draw, 1)
        drifting[2 * i % 200] = f"new{i}"  # links with the texts just before it only
        drifting[(2 * i + 90) % 200] = f"more{i}"
        texts += [" ".join(changed), " ".join(drifting)]
    rows = list(enumerate(texts, 1))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect())) == near_duplicate_oracle(rows)


@pytest.mark.parametrize("after", ["</head><body>", "<body>", ""])
def test_text_follows_a_head_without_end_tag(after):
    # A made-up page.
    page = f"<html><head><meta charset=utf-8><title>Name</title><style>p {{}}</style>{after}<p>First words.<p>More words."
    assert [t for t, _ in main_text.page_blocks(page)] == ["First words.", "More words."]
