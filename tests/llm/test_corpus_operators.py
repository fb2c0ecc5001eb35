"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import (attention_lm, contamination, curve_shards, exact_dedup, lm_scores, page_text, piece_scan, quality, simhash,
                        token_files, toxicity)
from quarry.llm.components import connected_components
from quarry.llm.words import split_words

LAYOUT = "doc_id long, text string, n long, entry string, salt string"
#: Made-up texts: nulls, empty and blank ones, repeats, near copies and a very long one.
BASE = " ".join(f"word{i} and the rest" for i in range(60))
TEXTS = [None, "", "  \n\t ", "One", "one two", BASE, BASE, BASE + " more", BASE.replace("word7 ", "Word7 "), "é漢字 x\x0by ▁ z", "a  b ",
         BASE * 40, "Call 555-1234 now!", "don't stop"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with column names that the operators also use inside."""
    return spark.createDataFrame([(i, t, i, "e", "s") for i, t in enumerate(TEXTS)], LAYOUT)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], LAYOUT)


def test_words_split_at_ascii_white_space_only():
    bounds, words = split_words(pa.array(["  Ab\x0bcÉ d ", "", "\x1cx"]))
    assert bounds.tolist() == [0, 2, 2, 3] and words.to_pylist() == ["ab", "cÉ d", "\x1cx"]


def test_exact_duplicates_match_brute_force(docs, empty):
    groups = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(t or "", []).append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r)[1:] for r in exact_dedup.exact_duplicates(docs).collect()} == want
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {max(g) for g in groups.values()}
    assert exact_dedup.exact_duplicates(empty).count() == exact_dedup.drop_exact_duplicates(empty).count() == 0


def test_one_row_of_each_text_stays_when_ids_repeat_or_are_null(spark):
    rows = [(5, "a", 1), (5, "a", 1), (5, "b", 2), (7, "b", 3), (None, "a", 4), (None, "c", 5), (None, "c", 5), (8, None, 6), (3, "", 7), (9, "d", None)]
    left = exact_dedup.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, digest int"))
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, [(5, "a", 1), (7, "b", 3), (None, "c", 5), (8, None, 6), (9, "d", None)]))


def test_fingerprint_links_match_all_pairs(spark):
    rng = random.Random(3)
    marks = {rng.getrandbits(64) for _ in range(60)}
    for m in list(marks)[:30]:
        for _ in range(4):
            m ^= 1 << rng.randrange(64)
            marks.add(m)
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    frame = spark.createDataFrame([(m,) for m in signed], "fingerprint long")
    for bits in (1, 2):
        links = simhash.near_links(frame, bits).collect()
        assert all(bin((a ^ b) & (1 << 64) - 1).count("1") <= bits for a, b in links)
        assert _groups(signed, links) == _groups(signed, [
            (a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= bits])


def _groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        root[find(a)] = find(b)
    found = {}
    for n in nodes:
        found.setdefault(find(n), set()).add(n)
    return sorted(map(sorted, found.values()))


def test_components_of_a_path_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_near_duplicates_of_odd_texts(docs, empty):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert len(got) == len(TEXTS) and got[0] == got[1] == got[2] == (0, 0) and got[5][1] == got[6][1] == got[8][1] == 5
    assert simhash.drop_near_duplicates(docs).columns == docs.columns
    assert simhash.near_duplicates(empty).count() == 0


def test_shards_are_even_and_follow_the_curve(spark, docs, empty):
    for n in (2, 3):
        cells = [r._cell for r in curve_shards.hilbert_cells(docs, n).orderBy("curve").collect()]
        at = np.array([[c >> 4 * i & 15 for i in range(n)] for c in cells])
        assert len(set(cells)) == 16 ** n and (np.abs(np.diff(at, axis=0)).sum(axis=1) == 1).all()
    from pyspark.sql import functions as F

    rows = curve_shards.assign_shards(docs, {"size": F.length("text"), "salt": F.col("salt")}, shards=4).collect()
    slots = Counter(r.shard for r in rows)
    assert len(rows) == len(TEXTS) and max(slots.values()) - min(slots.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in slots.items())
    assert curve_shards.assign_shards(empty, {"salt": F.col("salt")}).count() == 0


def test_token_files_round_trip_and_partial_reads(spark, docs, empty, scratch):
    from tokenizers import Tokenizer

    path, file = scratch + "/ids", tokenizer("word_bpe_49k.json")
    token_files.write_token_files(docs, path, file, end_id=2, frame_ids=50)
    plain = Tokenizer.from_file(file)
    want, start = {}, 0
    for i, t in enumerate(TEXTS):
        ids = plain.encode(t or "", add_special_tokens=False).ids + [2]
        want[i] = (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
    read = lambda wanted=None: {r.doc_id: (r.start, r.n_tokens, bytes(r.ids)) for r in token_files.read_token_files(spark, path, wanted).collect()}
    assert read() == want
    assert read({4, 11}) == {4: want[4], 11: want[11]}
    token_files.write_token_files(empty, scratch + "/none", file, end_id=2)
    assert token_files.read_token_files(spark, scratch + "/none").count() == 0


def test_token_files_hold_added_tokens_null_ids_and_many_frames(spark, scratch):
    from tokenizers import Tokenizer

    path, file = scratch + "/ids", tokenizer("word_bpe_49k.json")
    texts = ["One<|endoftext|>two", "<|EndOfText|> no mark", "a <|startoftext|>", *(f"text {i} " * i for i in range(40))]  # made-up marks
    rows = [(None, "first"), *((i, t) for i, t in enumerate(texts))]
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, file, end_id=2, frame_ids=30, file_frames=3)
    plain, want, start = Tokenizer.from_file(file), [], 0
    for i, t in rows:
        ids = plain.encode(t, add_special_tokens=False).ids + [2]
        want.append((i, start, ids))
        start += len(ids)
    got = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(spark, path).collect()]
    assert sorted(got, key=lambda r: r[1]) == want
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    for f in files:
        assert len(token_files.seek_table(memoryview(open(f"{path}/{f}", "rb").read()))[0]) <= 3
    assert len(files) > 4


def test_damaged_frame_is_reported():
    data = b"".join(f + token_files.SEPARATOR for f in token_files.pack_frames(
        iter([(np.array([1, 2]), np.array([2, 1]), np.array([7, 8, 9], "<u4"))]), 1))
    assert [x[3].tolist() for x in token_files.read_documents(memoryview(data))] == [[7, 8], [9]]
    with pytest.raises(ValueError):
        list(token_files.read_documents(memoryview(data[:6] + bytes([data[6] ^ 1]) + data[7:])))


def test_pieces_have_the_best_score_and_chunks_agree():
    pieces = piece_scan.Pieces(tokenizer("piece_bpe_32k.model"))
    scores = {i: pieces.scores[p] for p, i in pieces.ids.items()}
    total = lambda ids: sum(scores.get(i, 0) for i in ids)

    def best(text):
        found = [0.0]
        for end in range(1, len(text) + 1):
            found.append(max([found[a] + pieces.scores.get(text[a:end], -1e9) for a in range(max(0, end - 16), end)]))
        return found[-1]

    rng = random.Random(1)
    for n in range(60):
        text = "".join(rng.choice(["the", "re", " ", "  ", "\n", "é", "漢", "ation", "x."] if n % 2 else ["ab", "therein", "on"])
                       for _ in range(rng.randrange(1, 50)))
        _, ids = pieces.encode([text])
        if not n % 2:
            assert total(ids.tolist()) == pytest.approx(best(" " + text))
        size, whole = rng.choice([3, 7, 16, 20]), "\n " + text
        chunks = [(whole[a - 1:a + size + pieces.longest], min(size, len(whole) - a)) for a in range(1, len(text) + 2, size)]
        states = piece_scan.border_states(np.stack([pieces.transfer(c, 1, 1 + k) for c, k in chunks]))
        joined = [i for (c, k), a, b in zip(chunks, states, states[1:]) for i in pieces.trace(c, 1, 1 + k, a, b)]
        assert total(joined) == pytest.approx(total(ids.tolist()))
        assert pieces.decode(np.array([0, len(joined)]), np.array(joined)).to_pylist() == [text]


def test_giant_texts_encode_like_short_ones(docs, empty):
    file = tokenizer("piece_bpe_32k.model")
    short = {r.doc_id: (r.ids, r.restored) for r in piece_scan.encode_pieces(docs, file, giant=1 << 20).collect()}
    giant = {r.doc_id: (r.ids, r.restored) for r in piece_scan.encode_pieces(docs, file, giant=100, chunk=64).collect()}
    assert giant == short and all(ok for _, ok in short.values()) and short[0][0] == []
    decoded = piece_scan.decode_pieces(piece_scan.encode_pieces(docs, file), file)
    assert {r.doc_id: r.text for r in decoded.collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert piece_scan.encode_pieces(empty, file).count() == 0


def test_piece_encoding_holds_little_at_once():
    pieces = piece_scan.Pieces(tokenizer("piece_bpe_32k.model"))
    tracemalloc.start()
    pieces.encode([" ".join(f"w{i}" for i in range(k, k + 5000)) for k in range(0, 50_000, 5000)])
    remembered = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert remembered < 50 * 50_000  # bytes for 50,000 words
    chunk = "\n" + "some words " * 1500
    rows = [{"row": 1, "id": 1, "part": i, "size": len(chunk) - 1, "text": chunk, "enter": 0, "leave": 0} for i in range(200)]
    found = list(piece_scan.traced_chunks(pieces, iter([pa.RecordBatch.from_pylist(rows)])))
    assert sum(b.num_rows for b in found) == 200 and max(b.num_rows for b in found) * len(chunk) < 2 * piece_scan.STEP
    assert all(b["restored"].to_pylist() == [True] * b.num_rows for b in found)


def test_items_are_found_with_other_numbers_and_names(spark):
    item = "A train leaves for Boston with 40 people and after 3 hours it meets Anna who counts 40 bags for Boston today"
    other = item.replace("Boston", "Denver").replace("40", "75").replace("Anna", "Maria")
    broken = item.replace("40 people", "75 people").replace("for Boston today", "for Denver today")  # values that do not correspond
    rows = [(1, f"Before it. {item} and more"), (2, f"So then. {other}."), (3, broken), (4, "A train leaves for Boston and that is all of it"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (8, "too short"), (7, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.find_items(docs, items).collect()} == {(1, 9), (2, 9)}
    assert {r.doc_id for r in contamination.drop_contaminated(docs, items).collect()} == {3, 4, 5, 6}
    assert contamination.find_items(docs.limit(0), items).count() == contamination.find_items(docs, items.limit(0)).count() == 0


def test_pages_lose_side_elements_and_lines_of_their_neighbour(spark):
    marked = ('<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class="ad"><div>Buy</div></div><article><h1>Ti&amp;tle</h1>'
              '<p><b>One\n two<br>three<p>Four</p><form>Send</form></article><div id=comments>Nice</div><footer>End</footer><p')
    plain = "<p>Welcome to us</p><p>{}</p><p>All rights</p>"
    rows = [(1, "http://a.b/x/1", marked), (2, "http://c.d/x/1", plain.format("First")), (3, "http://c.d/x/2", plain.format("Second")),
            (4, None, None), (5, "http://[bad", "<script>x</script>"), (6, "http://e.f/", "<p>Alone</p>&am")]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Ti&tle\n\nOne two three\n\nFour", 2: "First", 3: "Second", 4: "", 5: "", 6: "Alone\n\n&am"}


@pytest.mark.parametrize("page, want", [
    ('<div class="content has-sidebar"><p>Text</p></div>', "Text"),
    ('<form id="search"><article><p>Text</p><div class="x comments"><article>Nice</article></div></article></form>', "Text"),
    ('<aside><main>Text</main></aside>', "Text"),
    ('<p class="notice">Note<p>One</p><p>Two</p>', "One\n\nTwo"),
    ('<div><p class="notice">Note <b>it</b></div>One', "One"),
    ('<ul><li class="share">Send<ul><li>a</li></ul><li>One</ul>Two', "One\n\nTwo"),
    ('<ul><li class="share">Send</ul>Two', "Two")])
def test_side_elements_do_not_take_the_article_with_them(page, want):
    assert page_text.main_text(page, []) == want


def test_shared_lines_are_a_longest_common_subsequence():
    a, b = np.array([1, 2, 3, 4, 2, 5]), np.array([2, 9, 4, 3, 2, 5])
    assert len(page_text.shared_lines(a, b)) == 4 and page_text.shared_lines(a, b[:0]).tolist() == []


def test_long_pages_share_lines_in_little_memory():
    rng = np.random.default_rng(1)
    for n in (30, 700):
        a, b = rng.integers(0, 9, n), rng.integers(0, 9, n + 5)
        found, want = page_text.shared_lines(a, b), page_text._lengths(a, b)[-1]
        left = iter(b.tolist())
        assert len(found) == want and (np.diff(found) > 0).all() and all(x in left for x in a[found].tolist())
    lines = rng.integers(0, 1 << 40, 50_000)
    assert len(page_text.shared_lines(lines, np.insert(lines, [9, 30_000], 5))) == 50_000


@pytest.mark.parametrize("page, want", [
    ("<article><p title=it's>First part</p><p>This isn't lost</p></article>", "First part\n\nThis isn't lost"),
    ('<article><p title="a > b" x = \'>\'>One</p><p>Two</p></article>', "One\n\nTwo"),
    ('<p>One</p><a href="open>Two</a><p>Three</p>', "One"),
    ("<a " * 200_000 + '"', "")])
def test_quotes_in_tags(page, want):
    assert page_text.main_text(page, []) == want


def test_rows_that_repeat_an_id_stay_or_go_alone(spark):
    other = " ".join(f"clean{i} words" for i in range(40))
    item = "which of these seven old bridges was built first and still carries trains today across the wide river"
    rows = [(3, BASE), (9, BASE + " "), (9, other), (None, item + " yes"), (None, other + " and then some more"), (4, item), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = lambda found: sorted((str(r.doc_id), (r.text or "")[:6]) for r in found.collect())
    assert left(simhash.drop_near_duplicates(docs.where("doc_id IN (3, 9)"))) == [("3", "word0 "), ("9", "clean0")]
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert left(contamination.drop_contaminated(docs, items)) == sorted(
        [("3", "word0 "), ("9", "word0 "), ("9", "clean0"), ("None", "clean0"), ("5", ""), ("6", "")])


def test_parts_of_items_and_items_with_a_changed_word(spark):
    words = [f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(60)]
    item, short = " ".join(words), " ".join(words[:20])
    numbers = " ".join(str(i) for i in range(3000))
    rows = [(1, "so " + " ".join(words[10:40])), (2, " ".join(words[10:20])), (3, short.replace(words[9], "other")), (4, numbers)]
    items = [(1, item), (2, short), (3, "1 2 3 4 5 6 7 8 9"), (4, "also 5 6 7 8 9 10 11 12 13 14 15")]
    got = contamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 1), (3, 2)}


def test_long_strings_with_equal_beginnings_keep_their_order(spark):
    from pyspark.sql import functions as F

    rows = [(i, f"https://site{i % 16:02d}.example/") for i in range(160)]
    placed = curve_shards.assign_shards(spark.createDataFrame(rows, "doc_id long, source string"), {"source": F.col("source")}, shards=16)
    assert all(r.n == 1 for r in placed.groupBy("shard").agg(F.count_distinct("source").alias("n")).collect())


def _held_out(rows, n):
    return [(t, y) for i, (t, y) in enumerate(rows) if i % 4 == n]


def test_classifiers_on_held_out_texts():
    rng = random.Random(0)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    # made-up words stand for insults, and marks after every word for junk
    toxic = [(" ".join(word() if rng.random() < 0.9 or not i % 2 else rng.choice(["zzorp", "quxxed"]) for _ in range(60)), i % 2) for i in range(400)]
    junk = [(" ".join(word() + ("***" if i % 2 else "") for _ in range(30)), 1 - i % 2) for i in range(200)]
    train, test = [r for k in (1, 2, 3) for r in _held_out(toxic, k) + _held_out(toxic, 0)[:0]], _held_out(toxic[1:], 0) + _held_out(toxic, 0)
    tagger = toxicity.train([t for t, _ in train], np.array([y for _, y in train], float))
    score = toxicity.document_scores(*toxicity.tag_texts(pa.array([t for t, _ in test] + [""]), tagger), tagger.level)
    assert ((score[:-1] >= toxicity.THRESHOLD) == [y == 1 for _, y in test]).mean() > 0.95 and score[-1] == 0
    model = quality.train([t for t, _ in junk[:150]], np.array([y for _, y in junk[:150]], float), 0.5)
    score = quality.score_texts(pa.array([t for t, _ in junk[150:]] + [""]), model)
    assert ((score[:-1] >= quality.THRESHOLD) == [y == 1 for _, y in junk[150:]]).mean() > 0.95 and 0 < score[-1] < 1


def test_one_toxic_word_counts_the_same_in_texts_of_any_length():
    for words in (1, 29, 30, 20_000):
        p = np.full(words, 1e-7)
        p[words // 2] = 0.9999
        assert toxicity.document_scores(np.array([0, words]), p, level=3.0)[0] == pytest.approx(0.9953, abs=1e-3)
        p[words // 2] = 0.6
        assert toxicity.document_scores(np.array([0, words]), p, level=3.0)[0] < 0.1


def test_tagger_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    emission, moves = rng.normal(size=6), rng.normal(size=(2, 2))
    weight = {}
    for tags in np.ndindex(*[2] * 6):
        weight[tags] = np.exp(emission @ np.array(tags) + sum(moves[a, b] for a, b in zip(tags, tags[1:])))
    want = [sum(w for t, w in weight.items() if t[i]) / sum(weight.values()) for i in range(6)]
    assert toxicity.marginals(emission, np.array([0, 0, 6]), moves) == pytest.approx(want, abs=1e-3)


def test_attention_scores_are_probabilities_and_look_back_only():
    rng = np.random.default_rng(0)
    ids = rng.integers(3, 20, 400)
    inputs, targets, bounds = np.concatenate([[1], ids]), np.concatenate([ids, [2]]), np.array([0, 401])
    model = attention_lm.train(inputs, targets, bounds, 25)
    assert sum(np.exp(attention_lm.log_probabilities(model, inputs[:9], np.append(targets[:8], i), np.array([0, 9]))[-1])
               for i in range(25)) == pytest.approx(1, abs=1e-3)
    changed = targets.copy()
    later = inputs.copy()
    later[300:] = 5
    assert np.allclose(attention_lm.log_probabilities(model, later, changed, bounds)[:300],
                       attention_lm.log_probabilities(model, inputs, targets, bounds)[:300], atol=1e-5)


def test_language_model_counts_match_brute_force(docs):
    from pyspark.sql import functions as F

    got = {r.doc_id: r for r in lm_scores.score_documents(docs, F.col("doc_id") % 5 == 1, tokenizer("piece_bpe_32k.model")).collect()}
    words = {i: (t or "").encode().lower().split() + [b""] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, ws in words.items() if i % 5 != 1 for w in ws)
    total = sum(counts.values())
    for i, ws in words.items():
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
        assert got[i].base_score == pytest.approx(base) and got[i].train_tokens == total
        assert (got[i].n_tokens, got[i].n_known) == (len(ws), sum(counts[w] > 0 for w in ws)) and np.isfinite(got[i].score)


def test_language_model_learns_word_order_from_long_documents(spark):
    from pyspark.sql import functions as F

    def score(order):
        # made-up texts with equal word counts
        rows = [(1, "red green blue black white"), *((i, " ".join([order] * 1500)) for i in range(2, 42))]
        frame = spark.createDataFrame(rows, "doc_id long, text string")
        return lm_scores.score_documents(frame, F.col("doc_id") == 1, tokenizer("piece_bpe_32k.model")).where("held_out").first()

    same, other = score("red green blue black white"), score("white black blue green red")
    assert same.base_score == pytest.approx(other.base_score) and same.score > other.score + 0.5


def test_whole_tables_of_odd_rows(docs, empty):
    model = quality.train(["good words here", "bad!! bad!!"], np.array([1.0, 0.0]), 0.5)
    assert quality.keep_good(docs, model).columns == docs.columns and quality.score_quality(docs, model).count() == len(TEXTS)
    tagger = toxicity.train(["good words here", "bad bad"], np.array([0.0, 1.0]))
    assert toxicity.score_toxicity(docs, tagger).count() == len(TEXTS)
    assert quality.score_quality(empty, model).count() == toxicity.score_toxicity(empty, tagger).count() == 0


def test_models_learn_from_nothing_without_failing(empty):
    from pyspark.sql import functions as F

    labels = empty.select("doc_id", F.lit(1).alias("toxic"), F.lit(1).alias("quality"))
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels)).count() == 0
    assert quality.score_quality(empty, quality.fit_quality(empty, labels)).count() == 0
    assert lm_scores.score_documents(empty, F.lit(False), tokenizer("piece_bpe_32k.model")).count() == 0
