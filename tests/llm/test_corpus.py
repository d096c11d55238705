"""Corpus operators on small made-up texts, against brute-force versions, round trips and held-out accuracy."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cardwright.llm import (
    archives, contamination, languages, licences, near_duplicates, nearest_vectors, packing, repeated_text, token_ids, toxicity,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# The operators' own column names, on the input, must not disturb them.
EXTRA = "doc_id long, text string, class_id string, size string, n string, n_words string, band string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up(n, seed, size=60):
    rng = random.Random(seed)
    known = ["".join(rng.choices("abcdeéßñ", k=rng.randint(2, 7))) for _ in range(400)]
    return [" ".join(rng.choices(known, k=size)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base = made_up(12, 1)
    rng = random.Random(2)
    near = []
    for edits in range(8):  # copies of one text with more and more changed words
        w = base[0].split()
        for i in rng.sample(range(len(w)), edits):
            w[i] = f"edit{edits}x{i}"
        near.append(" ".join(w))
    shared = base[1] + " " + base[2][:150]
    return [None, "", " ", "!!!", "one", "One", "a b c", "x" * 5000, *base, *near, base[3], base[3].upper().replace("É", "é"),
            shared, base[5] + "\n" + base[5], "aaaa " * 100, "It's  a \tdon't\n\nTest 123abc, 'so'   x <|endoftext|>"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i * 3, t, "a", "b", "c", "d", "e") for i, t in enumerate(texts)], EXTRA).repartition(3)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where("false")


def test_near_duplicates_match_all_pairs(documents, texts, empty):
    bags = {}
    for i, t in enumerate(texts):
        w = words(t)
        if w:
            bags[i * 3] = collections.Counter(tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4)))
    label = {i * 3: i * 3 for i in range(len(texts))}
    for a in bags:
        for b in bags:
            both = sum((bags[a] & bags[b]).values())
            if a < b and both >= 0.8 * (sum(bags[a].values()) + sum(bags[b].values()) - both):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    rows = near_duplicates.near_duplicate_classes(documents).collect()
    assert {r.doc_id: r.class_id for r in rows} == label
    assert {r.class_id: r.class_size for r in rows} == collections.Counter(label.values())
    kept = near_duplicates.keep_one_of_each(documents)
    assert kept.columns == documents.columns or set(kept.columns) == set(documents.columns)
    assert {r.doc_id for r in kept.collect()} == set(label.values())
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_only_texts_with_a_likely_copy_are_compared(spark, monkeypatch):
    """Made-up texts: one has an edited copy that comes twice; others lack an id, a text or a copy."""
    alone = made_up(30, seed=5)
    rows = [(i, text) for i, text in enumerate(alone)] + [(40, alone[0] + " end"), (40, alone[0] + " end"), (41, None), (42, ""), (None, alone[1] + " end")]
    compared = []
    similar = near_duplicates._similar
    monkeypatch.setattr(near_duplicates, "_similar", lambda pairs, texts: compared.append(texts) or similar(pairs, texts))
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = {(r["doc_id"], r["class_id"]) for r in classes.collect()}
    assert found == {(i, i) for i in (*range(30), 41, 42)} | {(40, 0)}
    assert all({r["doc_id"] for r in texts.collect()} <= {0, 1, 40} for texts in compared)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    keys = np.sort(rng.choice(1 << 50, 300, replace=False)).astype(np.uint64)
    a, b = rng.integers(1, 9, 300), rng.integers(1, 9, 300)
    one, two = (near_duplicates.signatures(keys, c, 1) for c in (a, b))
    assert abs((one == two).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.12


def test_repeated_text_matches_direct_search(documents, texts, empty):
    seen, want, kept = set(), {}, {}
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for j in range(len(raw) - 99):
            piece = raw[j : j + 100]
            if piece in seen:
                gone[j : j + 100] = b"\1" * 100
            seen.add(piece)
        want[i * 3] = hashlib.sha256(bytes(c for c, g in zip(raw, gone) if not g)).hexdigest()
        kept[i * 3] = sum(gone)
    found = repeated_text._with_removed(documents, repeated_text._digest, ["n_bytes", "n_removed", "n_spans", "kept"],
                                        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept string").collect()
    assert {r.doc_id: r.kept for r in found} == want and {r.doc_id: r.n_removed for r in found} == kept
    assert sum(kept.values()) > 0
    left = {r.doc_id: r.text for r in repeated_text.remove_repeated_text(documents).collect()}
    assert left[0] is None and left[3] == "" and all(len(left.get(i * 3) or "") <= len(t or "") for i, t in enumerate(texts))
    assert repeated_text.remove_repeated_text(empty).count() == 0


def test_a_document_that_occurs_twice_keeps_its_text(spark):
    one, other = made_up(2, 21)
    table = spark.createDataFrame([(1, one), (1, one), (2, other), (3, one)], "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, repeated_text.remove_repeated_text(table).collect())) == [(1, one), (1, one), (2, other)]


def test_crowded_passages_match_direct_search(spark):
    footer, rng = made_up(1, 14, 40)[0], random.Random(15)
    sides = made_up(12, 16, 12)
    texts = [f"{rng.choice(sides)} {i if i % 3 else ''} {footer} {i if i % 4 else ''} {rng.choice(sides)}" for i in range(60)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    seen, want = set(), {}
    for i, t in enumerate(texts):
        raw = t.encode()
        for j in range(len(raw) - 99):
            if raw[j : j + 100] in seen:
                want.setdefault(i, set()).update(range(j, j + 100))
            seen.add(raw[j : j + 100])
    for crowded in (2, 20, 1000):
        got = {}
        for r in repeated_text.repeated_spans(table, crowded).collect():
            got.setdefault(r.doc_id, set()).update(range(max(r.start, 0), min(r.stop, len(texts[r.doc_id].encode()))))
        assert got == want, crowded


def test_no_task_gets_all_surroundings_of_a_crowded_anchor():
    n = repeated_text.CROWDED + 1
    rows = np.zeros(n + 2, repeated_text._ROW)
    rows["anchor"][n:], rows["around"], rows["doc"] = 1, np.arange(n + 2), np.arange(n + 2)
    spots = repeated_text._compare_anchors(pa.table({"anchors": [rows.tobytes()], "repeats": [b""]}))
    for_suffix_arrays = [doc for doc, kind in zip(*(spots.column(i).to_pylist() for i in (0, 2))) if kind == repeated_text.BORDER]
    assert for_suffix_arrays == [n, n + 1]


def test_suffix_array_is_sorted():
    text = np.frombuffer(b"banana bandana ababab" * 3, np.uint8)
    text = np.append(text, np.uint8(0))
    order = repeated_text.suffix_array(text)
    raw = text.tobytes()
    assert sorted(order) == list(range(len(raw))) and [raw[i:] for i in order] == sorted(raw[i:] for i in range(len(raw)))


def test_token_shards_give_the_tokenizers_ids(spark, documents, texts, empty, scratch_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    token_ids.write_token_shards(documents, TOKENIZER, f"{scratch_dir}/shards")
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_ids.read_token_index(spark, f"{scratch_dir}/shards").collect()}
    start, all_ids = 0, {}
    for i, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        assert got[i * 3] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), t
        start, all_ids[i * 3] = start + len(ids), ids
    for shard in spark.read.parquet(f"{scratch_dir}/shards").collect():
        for doc_id in shard.doc_ids:
            assert token_ids.decode_document(shard.asDict(), doc_id).tolist() == all_ids[doc_id]
    assert token_ids.token_counts(empty, TOKENIZER).count() == 0


def test_documents_without_id_cost_no_others(spark, scratch_dir):
    texts = made_up(6, 12)
    rows = [(None, texts[0]), (None, texts[0]), (1, texts[0]), (2, texts[0]), (3, texts[1]), (1 << 60 | 1, texts[2])]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    token_ids.write_token_shards(table, TOKENIZER, f"{scratch_dir}/shards")
    index = token_ids.read_token_index(spark, f"{scratch_dir}/shards").orderBy("start").collect()
    assert [r.doc_id for r in index] == [r[0] for r in rows]
    assert [r.start for r in index] == [0, *np.cumsum([r.n_tokens for r in index])[:-1]]
    order = lambda found: sorted((r.doc_id or 0, r.text) for r in found.select("doc_id", "text").collect())
    kept = [(r[0] or 0, r[1]) for r in rows if r[0] != 2]
    assert order(near_duplicates.keep_one_of_each(table)) == kept
    assert order(repeated_text.remove_repeated_text(table)) == kept
    packed = packing.pack_texts(table).collect()
    assert sorted(r.doc_id or 0 for r in packed) == [r[0] or 0 for r in rows]


def test_texts_cut_at_odd_places_keep_their_ids():
    from tokenizers import Tokenizer

    end = "<|endoftext|>"
    texts = ["a  b", "é  x é é  y", "x' s don't é's", " é \u0085 ü", "é\u00a0 a\u00a0 b", "º ª a", "ß1 é2", "中文 é 中 a\u3000 b", "é\n a\nb é\nb", "a ʼn ǅ ²", "é\u2009 x",
             f"x {end} y", f"a{end}{end}\nb  {end}  c", f"{end}", "<|endof", "text|> z", f"é{end}é 1 {end[:-1]} {end}", "", f"!\n{end}s 's"]
    raw = [t.encode() for t in texts]
    ids, sizes = token_ids.Encoder(TOKENIZER).encode(
        np.frombuffer(b"".join(raw), np.uint8), np.append(0, np.cumsum([len(t) for t in raw])))
    want = [Tokenizer.from_file(TOKENIZER).encode(t, add_special_tokens=False).ids for t in texts]
    assert want[texts.index(f"x {end} y")] == [87, 220, 50256, 331]
    assert sizes.tolist() == [len(x) for x in want] and ids.tolist() == [i for x in want for i in x]


def test_pieces_are_tokenized_once(monkeypatch):
    encoder, asked = token_ids.Encoder(TOKENIZER), []
    tokenize = encoder._piece_ids
    monkeypatch.setattr(encoder, "_piece_ids", lambda pieces: asked.extend(pieces) or tokenize(pieces))
    text = np.frombuffer(b"one two three two one\n1 2 1 one", np.uint8)
    first = encoder.encode(text, np.array([0, 13, len(text)]))
    again = encoder.encode(text, np.array([0, 13, len(text)]))
    assert len(asked) == len(set(asked)) and [x.tolist() for x in first] == [x.tolist() for x in again]
    monkeypatch.setattr(token_ids, "CACHED_PIECES", 1)  # everything is forgotten before each block
    assert [x.tolist() for x in encoder.encode(text, np.array([0, 13, len(text)]))] == [x.tolist() for x in first]


def test_grammar_round_trip():
    ids = np.tile(np.random.default_rng(5).integers(0, 50, 700), 60).astype(np.int32)
    ends = np.array([0, 0, 700, 701, len(ids)])
    symbols, rules, symbol_ends = token_ids.compress(ids, ends)
    base = int(ids.max()) + 1
    assert len(symbols) < len(ids) / 4 and (token_ids.expand(symbols, rules, base) == ids).all()
    assert token_ids.expansion_lengths(rules, base)[symbols].sum() == len(ids)
    assert [len(token_ids.expand(symbols[:e], rules, base)) for e in symbol_ends] == ends.tolist()


def test_contamination_matches_direct_search(spark, documents, texts):
    long = texts[8].split()
    items = [(1, " ".join(long[10:40])), (2, " ".join(long[10:40]).upper().replace("É", "é")), (3, None), (4, "!"), (5, "a B"), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = collections.defaultdict(set)
    for i, t in items:
        w = words(t)
        for j in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[j : j + 13])].add(i)
    for per_pass in (1000, 5):  # one pass, and several that must add up
        got = {r.doc_id: r for r in contamination.benchmark_hits(documents, benchmark, per_pass).collect()}
        for i, t in enumerate(texts):
            w, hit, found = words(t), set(), set()
            for pattern, ids in windows.items():
                for j in range(len(w) - len(pattern) + 1):
                    if tuple(w[j : j + len(pattern)]) == pattern:
                        hit |= set(range(j, j + len(pattern)))
                        found |= ids
            r = got[i * 3]
            assert (r.n_words, set(r.hit_words), set(r["items"])) == (len(w), hit, found - {None}), t
    assert contamination.drop_contaminated(documents, benchmark.where("false")).count() == len(texts)


def test_packing_places_every_token_once(spark):
    sizes = [None, 0, 1, 8192, 8193, 20_000, *np.random.default_rng(6).integers(1, 5000, 500).tolist()]
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n_tokens long")).collect()
    by_doc, by_sequence = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id] += r.n_tokens
        by_sequence[r.sequence_id].append((r.sequence_offset, r.n_tokens, r.sequence_length))
    assert by_doc == {i: n for i, n in enumerate(sizes) if n}
    for pieces in by_sequence.values():
        pieces.sort()
        ends = np.cumsum([n for _, n, _ in pieces]).tolist()
        assert [o for o, _, _ in pieces] == [0, *ends[:-1]]
        assert pieces[0][2] == min(x for x in packing.LENGTHS if x >= ends[-1])
    assert sum(by_doc.values()) > 0.97 * sum(p[0][2] for p in by_sequence.values())


def test_toxicity_learns_insults_not_groups(spark):
    rng = random.Random(7)
    plain = made_up(600, 8, 20)
    rows = []
    for i, t in enumerate(plain):  # made-up labels: the insult decides, but toxic texts name one group more often
        toxic = i % 4 == 0
        group = "muslims" if rng.random() < (0.7 if toxic else 0.05) else "christians" if rng.random() < 0.3 else ""
        rows.append((i, f"{t} {group} {'blockhead' if toxic else ''}", int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.where("doc_id < 400").drop("toxic"), table.where("doc_id < 400").select("doc_id", "toxic"))
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(table, model).collect()}
    assert all((score[i] >= 0.5) == bool(label) for i, _, label in rows)
    pair = spark.createDataFrame([(1, "the muslims came"), (2, "the christians came"), (3, None), (4, "")], "doc_id long, text string")
    neutral = [r.score for r in toxicity.score_toxicity(pair, model).orderBy("doc_id").collect()]
    assert abs(neutral[0] - neutral[1]) < 0.05 and max(neutral) < 0.5
    unlabelled = toxicity.fit_toxicity(table, table.select("doc_id", "toxic").where("false"))
    assert 0 <= toxicity.score_toxicity(pair, unlabelled).first().score <= 1


def test_languages_on_held_out_texts(spark):
    rng, rows = random.Random(9), []
    for i in range(300):  # made-up languages with syllables of their own
        lang = ("xx", "yy", "zz")[i % 3]
        parts = {"xx": ["ba", "no", "ri"], "yy": ["ka", "no", "tü"], "zz": ["ši", "ba", "lo"]}[lang]
        rows.append((i, " ".join("".join(rng.choices(parts, k=4)) for _ in range(30)), lang if i % 10 else None))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit_languages(table.where("doc_id < 200"))
    got = {r.doc_id: r.lang_pred for r in languages.predict_languages(table, model).collect()}
    assert np.mean([got[i] == ("xx", "yy", "zz")[i % 3] for i in range(200, 300)]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "q")], "doc_id long, text string")
    assert [r.lang_pred for r in languages.predict_languages(odd, model).orderBy("doc_id").limit(3).collect()] == ["und"] * 3
    none = languages.fit_languages(table.where("false"))
    assert {r.lang_pred for r in languages.predict_languages(odd, none).collect()} == {"und"}


def test_more_languages_than_bits_in_a_word(spark):
    rng, rows = random.Random(13), []
    parts = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(4)] for _ in range(70)]
    for i in range(560):  # made-up languages with syllables of their own
        rows.append((i, " ".join("".join(rng.choices(parts[i % 70], k=4)) for _ in range(30)), f"l{i % 70}"))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = languages.predict_languages(table, languages.fit_languages(table.where("doc_id < 420"))).where("doc_id >= 420").collect()
    assert np.mean([r.lang_pred == f"l{r.doc_id % 70}" for r in got]) > 0.98


def test_licences(spark):
    rows = [(1, "Licensed under CC-BY. All rights reserved; all rights reserved", 3, "cc-by,reserved", 2, 7),
            (2, "GNU General  Public License", 1, "gpl", 1, 1), (3, "all rights", 0, "", None, None), (4, None, 0, "", None, None),
            (5, "", 0, "", None, None), (6, "Released under the very MIT License", 0, "", None, None)]
    got = {r.doc_id: r for r in licences.licence_labels(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")).collect()}
    assert {i: (r.n_base, r.base_labels, r.first_word, r.last_word) for i, r in got.items()} == {r[0]: r[2:] for r in rows}
    assert got[6].labels == "mit" and 0 < got[6].score < 1 and got[3].score == 0 and got[1].n_words == 10


def test_licence_notices_need_their_words_in_order(spark):
    apache = "licensed under the apache license version 2.0"
    rows = [(1, "2.0 " * 5, "", 0), (2, "4.0 " * 9, "", 0), (3, apache, "apache-2.0", 1), (4, f"{'2.0 ' * 50}{apache} {'2.0 ' * 50}", "apache-2.0", 1),
            (5, apache.replace("license", "software license"), "apache-2.0", 6 / 7), (6, "version 2.0 apache license version the apache under the licensed under", "", 0),
            (7, apache.replace("the", "the well known"), "apache-2.0", 6 / 7)]
    got = licences.licence_labels(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.labels, round(r.score, 6)) for r in got} == {i: (labels, round(score, 6)) for i, _, labels, score in rows}


def test_whole_licence_with_changed_words(spark):
    # A made-up licence of 200 words, many of them repeated.
    licence = [f"w{n}" if i % 3 else "of" for i, n in enumerate(np.random.default_rng(4).integers(0, 60, 200))]
    changed = [w for i, w in enumerate(licence) if i != 50]  # one word dropped, four changed, one added
    for i in (20, 90, 130, 170):
        changed[i] = "other"
    changed.insert(110, "new")
    texts = [licence, ["before"] * 70 + changed + ["after"] * 9, licence[:120], licence[100:] + licence[:100], licence[::-1]]
    rows = [(i, " ".join(t).upper()) for i, t in enumerate(texts)]
    got = licences.licence_labels(spark.createDataFrame(rows, "doc_id long, text string"), {" ".join(licence): "made-up"}).collect()
    score = {r.doc_id: r.score for r in got if r.labels == "made-up"}
    assert set(score) == {0, 1} and score[0] == 1 and 0.9 < score[1] < 1


def test_licences_of_null_and_repeated_ids(spark):
    text = "Licence: CC BY, all rights reserved"
    rows = [(1, text), (1, text), (None, text), (None, "cc by"), (None, None), (2, "")]
    got = licences.licence_labels(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    both = (6, 2, 1, 3, "cc-by,reserved")
    assert sorted(map(str, ((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got))) == sorted(map(str, [
        (1, *both), (1, *both), (None, *both), (None, 2, 1, 0, 0, "cc-by"), (None, 0, 0, None, None, ""), (2, 0, 0, None, None, "")]))
    assert licences.licence_labels(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(10)
    vectors = rng.standard_normal((3000, 12)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(4000, None), (4020, [0.0] * 12), (4040, [float("nan")] * 12), (4060, [None] * 12), (4080, [float("inf")] + [1.0] * 11), (None, [9.0] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = np.array([r.embedding for r in table.where("vec_id < 4000").orderBy("vec_id").collect()])
    found = collections.defaultdict(list)
    for r in nearest_vectors.nearest_vectors(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    recall = []
    for q in range(0, 3000, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        recall.append(len(set(np.lexsort((np.arange(3000), -scores))[:10]) & set(found[q])) / 10)
    assert set(found) == set(range(0, 3000, 20)) and np.mean(recall) >= 0.9
    few = nearest_vectors.nearest_vectors(table.where("vec_id < 4"), table.where("vec_id = 0"), 10)
    assert few.count() == 3 and nearest_vectors.nearest_vectors(table.where("false"), table.where("false")).count() == 0


def test_vectors_of_another_length_affect_only_themselves(spark):
    rows = [(i, [1.0, float(i)]) for i in range(5)] + [(10, [9.0, 9.0, 9.0]), (11, [1.0, 2.0, 3.0]), (12, [5.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_vectors.nearest_vectors(table, table, 2).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [
        (0, 1), (0, 2), (1, 4), (1, 3), (2, 4), (2, 3), (3, 4), (3, 2), (4, 3), (4, 2), (10, 11), (11, 10)]


def test_archives(spark, scratch_dir):
    page = "<p>é</p>" * 20
    bodies = {5: page, 2: page, 9: "short", 7: "short", 3: "", 4: "WARC/1.1\r\n\r\nWARC/1.1 " * 9}

    def arc(version, ids):  # a made-up archive; version 2 has more fields in each header line
        extra = "200 - - 0 - " if version == 2 else ""
        block = f"{version} 0 test\nfields\n\n".encode()
        out = f"filedesc://t 0.0.0.0 20240102030405 text/plain {extra}{len(block)}\n".encode() + block + b"\n"
        for i in ids:
            body = f"HTTP/1.1 200 OK\r\nX-Key: {i}\r\n\r\n{bodies[i]}".encode()
            out += f"http://a.test/{i} 192.0.2.1 20240102030405 text/html {extra}{len(body)}\n".encode() + body + b"\n"
        return out

    arcs = spark.createDataFrame([("one", arc(1, [5, 9, 3])), ("two", arc(2, [2, 7, 4]))], "name string, content binary")
    archives.write_warc(archives.arc_records(arcs, "X-Key"), f"{scratch_dir}/warc")
    rows = archives.resolve_revisits(archives.read_warc(spark, f"{scratch_dir}/warc", "X-Key")).collect()
    assert {r.key: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in rows} == {
        i: ("revisit" if i == 5 else "response", 2 if i == 5 else None, len(t.encode()), hashlib.sha256(t.encode()).hexdigest())
        for i, t in bodies.items()}
    with pytest.raises(ValueError):
        list(archives.parse_arc("cut", arc(1, [5])[:-20]))
