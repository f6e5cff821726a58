"""The text jobs against plain Python on small tables that the tests make up, odd rows included."""

import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meridian.llm import chat_trees, co_training, decontamination, language_id, line_cleaning, line_dedup, near_duplicates, prefix_bpe, token_counts, token_files
from meridian.llm.components import connected_components
from meridian.llm.line_index import CountIndex
from meridian.llm.vocabulary import BYTE_BPE, WORD_BPE, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared lines, odd white space, and null, empty and long texts."""
    rng = random.Random(4)
    vocabulary = ["alpha", "Beta", "gamma,", "délta", "the", "of", "it's", "x", "42", "river."]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 12, 60]))) + "." for _ in range(40)]
    texts += [texts[k] for k in (0, 1, 1)]
    long = " ".join(f"w{k}" for k in range(200))
    texts += [long, long.replace("w7 ", "new "), long.replace("w99 ", "other "), long.upper()]
    texts = [t + "\n  Shared LINE \n" if k % 3 == 0 else t for k, t in enumerate(texts)]
    texts += [None, "", " \n\t\n", "a\x1cb\x85c d", "word " * 30000, "z" * 5000, "<|endoftext|> x"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with columns that clash with those that the jobs make."""
    return spark.createDataFrame([(i, t, "en", "s", 1.5, "clash") for i, t in rows], "doc_id long, text string, lang string, source string, kept double, token_ids string").repartition(3)


def test_line_cleaning_counts(docs, rows):
    found = {r["doc_id"]: r for r in line_cleaning.clean_lines(docs, keep=["doc_id"]).collect()}
    for i, text in rows:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        times = collections.Counter(windows)
        repeated = {k + n for k, w in enumerate(windows) if times[w] > 1 for n in range(8)}
        got = found[i]
        assert (got["n_words"], got["word_chars"], got["n_dup_lines"], got["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert got["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_line_cleaning_removes_furniture(spark):
    prose = "The river ran past the old mill and on to the sea, as it always had.\n" * 1 + "Nobody in the village could say how old the mill was, or who had built it."
    made = spark.createDataFrame([(1, prose + "\nHome | News | About\nAll rights reserved."), (2, "Home | News | About | Contact | Help\n" * 9)], "doc_id long, text string")
    assert [(r["doc_id"], r["text"]) for r in line_cleaning.keep_clean(made).collect()] == [(1, prose)]


def test_shared_lines(docs, rows):
    key = lambda line: lower(line.strip(" \t\n\r\x0b\x0c"))
    times = collections.Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")} - {""})
    for r in line_dedup.drop_shared_lines(docs, min_docs=10).collect():
        lines = (dict(rows)[r["doc_id"]] or "").split("\n")
        kept = [x for x in lines if times[key(x)] < 10]
        assert (r["n_lines"], r["n_dropped"], r["kept_text"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_count_index():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64))
    index = CountIndex.from_bytes(CountIndex.build(keys, np.arange(len(keys))).to_bytes())
    assert (index.lookup(keys) == np.arange(len(keys))).all()
    assert not index.lookup(keys + np.uint64(1)).any()
    assert not CountIndex.build(keys[:0], np.zeros(0)).lookup(keys).any()


def test_near_duplicates(docs, rows):
    sets = {}
    for i, text in rows:
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(component[a], component[b]), min(component[a], component[b])
            component = {i: new if c == old else c for i, c in component.items()}
    found = {r["doc_id"]: tuple(r)[1:] for r in near_duplicates.near_duplicate_groups(docs, near_duplicates.Similarity(85)).collect()}
    assert found == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}


def test_large_groups_of_near_copies(spark, monkeypatch):
    """Made-up texts that drift apart word by word: some are linked only through others, and blocks split them all."""
    rng, words, texts = random.Random(9), [f"w{k}" for k in range(150)], []
    for k in range(160):
        words[rng.randrange(150)] = f"new{k}"
        texts.append(" ".join(words))
        if k % 8 == 0:
            texts.append(" ".join(w if j % 40 else f"far{k}" for j, w in enumerate(words)))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = lambda: sorted(map(tuple, near_duplicates.near_duplicate_groups(frame).collect()))
    whole = groups()
    monkeypatch.setattr(near_duplicates, "GROUP_DOCS", 20)
    monkeypatch.setattr(near_duplicates, "REPRESENTATIVES", 2)
    assert groups() == whole


def test_texts_sent_for_a_large_group_grow_with_its_size(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_DOCS", 20)
    members = spark.range(1000).selectExpr("id as node", "0L as candidates", "50L as n_shingles")
    assert near_duplicates._in_parts(members).count() < 3000


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101)], "a long, b long")
    assert {r["node"]: r["component"] for r in connected_components(edges).collect()} == {**{k: 0 for k in range(61)}, 100: 100, 101: 100}


def test_edit_distance_search():
    def plain(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        return min(row)
    rng = random.Random(2)
    for _ in range(200):
        item, text = "".join(rng.choices("abc", k=rng.randint(1, 80))), "".join(rng.choices("abc", k=rng.randint(0, 60)))
        assert decontamination.best_match(item, text)[0] == plain(item, text)


def test_edited_benchmark_item_is_found(spark, docs):
    item = "Which of the seven rivers of the northern plain reaches the sea without passing a single town on its way?"
    edited = item.upper().replace("SEVEN", "SEVAN").replace(" A SINGLE", "\n a  single")
    made = spark.createDataFrame([(1, f"Some text. {edited} More."), (2, "Which of the seven rivers is long?"), (3, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(5, item), (5, item), (6, None), (7, "short")], "item_id long, text string")
    (found,) = decontamination.find_leaks(made, bench).collect()
    assert (found["doc_id"], found["item_id"], found["distance"]) == (1, 5, 1)
    assert f"Some text. {edited} More."[found["start"]:found["end"]] == edited.rstrip("?")
    assert [r["doc_id"] for r in decontamination.without_leaks(made, bench).orderBy("doc_id").collect()] == [2, 3]
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0


def test_encoding_equals_the_library(docs, rows):
    content = tokenizer_file(WORD_BPE)
    library = Tokenizer.from_str(content)
    for r in prefix_bpe.decode(prefix_bpe.encode(docs, content), content).collect():
        ids = library.encode(dict(rows)[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["token_ids"] == ids and r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_token_file_round_trip(spark, docs, rows, tmp_path):
    content = tokenizer_file(WORD_BPE)
    library, path, start = Tokenizer.from_str(content), str(tmp_path / "file"), 0
    token_files.write_token_file(docs, path, content, end_id=2)
    read = token_files.read_token_file(spark, path, "ids array<long>", lambda ids, bounds: ([ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])],))
    found = {r["id"]: r for r in read.collect()}
    for i, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids"]) == (start, len(ids), ids)
        start += len(ids)


def test_encoder_agrees_with_the_library():
    # made-up marks, control strings, letters that change under normalization, and parts met before
    texts = [None, "", " \n", "It'S don'T. A.B, c ,d", "a b. c", "it's. it's!! a%%% b.%%", "c<|endoftext|>. <|EndOfText|> x;y;",
             "T\u0308 t\u0308 \u0130 \u212a K", "the The THE the.", "'s 's' 12a3"]
    encoder, library = token_files.LibraryEncoder(tokenizer_file(WORD_BPE)), Tokenizer.from_str(tokenizer_file(WORD_BPE))
    for part in (texts, texts[::-1]):
        ids, bounds = encoder.encode(pa.array(part, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library.encode(x or "", add_special_tokens=False).ids for x in part]


def test_numbers_of_all_sizes_pack():
    numbers, bounds = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1]), np.array([0, 0, 3, 7])
    control, data, controls, _ = token_files.pack(numbers, bounds)
    assert (token_files.unpack(control, data, controls, np.diff(bounds)) == numbers).all()


def test_recount_after_random_edits(spark):
    content, rng = tokenizer_file(BYTE_BPE), random.Random(3)
    library = Tokenizer.from_str(content)
    library.encode_special_tokens = True
    bits = ["a", "b ", "  ", "\n", " the", "'s", "9", "\xa0", "　", " .", "\x1c", "é"]
    made = {}
    for i in range(80):
        text = "".join(rng.choices(bits, k=rng.choice([0, 1, 5, 300])))
        cuts = sorted(rng.sample(range(len(text) + 1), 4)) if len(text) > 4 else []
        made[i] = text, [(a, b, "".join(rng.choices(bits, k=2))) for a, b in zip(cuts[::2], cuts[1::2])]
    frame = spark.createDataFrame([(i, t, e) for i, (t, e) in made.items()] + [(-1, None, None)], f"doc_id long, text string, {token_counts.EDITS}")
    for r in token_counts.recount_tokens(token_counts.count_tokens(frame, content), content).collect():
        text, edits = made.get(r["doc_id"], ("", []))
        for start, end, new in reversed(edits):
            text = text[:start] + new + text[end:]
        assert (r["text"] or "") == text and r["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)


def test_chat_trees(spark):
    # made-up chat turns, one of which holds a template's control strings
    talks = {1: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello <|im_end|> </s>")], 2: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Yes?")],
             3: [("user", None), (None, "<\\|im_end|>")]}
    turns = spark.createDataFrame([(i, k, role, text) for i, talk in talks.items() for k, (role, text) in enumerate(talk)], "conv_id long, turn int, role string, text string")
    content = tokenizer_file(BYTE_BPE)
    nodes, paths = chat_trees.build_trees(turns, content)
    assert nodes.count() == 6
    trees = collections.defaultdict(list)
    for r in nodes.collect():
        trees[r["tree"]].append(r)
    for tree in trees.values():
        at = 0
        for r in sorted(tree, key=lambda r: r["start"]):
            assert r["start"] == at and r["position"] == sum(x["end"] - x["start"] for x in r["attends"])
            at += len(r["token_ids"])
    for r in chat_trees.read_conversations(nodes, paths, content).collect():
        assert chat_trees.turns_of(r["formatted"]) == [(a or "", b or "") for a, b in talks[r["conv_id"]]]
        assert r["loss_texts"] == [b for a, b in talks[r["conv_id"]] if a == "assistant"]


def test_language_of_pages(spark):
    texts = {"en": "the river and the house were there when this other thing was with them", "de": "der fluss und das haus waren nicht weit von einer alten kirche entfernt"}
    known = spark.createDataFrame([(t, lang) for lang, t in texts.items()] + [(None, "en"), ("x", None)], "text string, lang string")
    pages = spark.createDataFrame([(1, "http://a.example.de/x", f"<html lang='de'><p>{texts['de']}</p>"), (2, "http://b.example.com/en/x", f"<html><p>{texts['en']}</p>"),
                                   (3, "http://a.example.de/y", f"<html lang='en'><p>{texts['de']}</p>"), (4, None, None)], "page_id long, url string, html string")
    found = {r["page_id"]: r["lang"] for r in language_id.identify_languages(pages, known).collect()}
    assert [found[k] for k in (1, 2, 3)] == ["de", "en", "de"] and 4 in found
    assert {r["lang"] for r in language_id.identify_languages(pages, known.limit(0)).collect()} == {None}


def test_quality_on_unseen_documents(spark):
    rng = random.Random(6)
    good = lambda: " ".join(rng.choices(["river", "house", "the", "of", "and", "old", "town"], k=40)) + "."
    bad = lambda: " ".join(rng.choices(["buy***", "now###", "cheap$$$", "the&&&"], k=40))
    made = [(i, (bad if i % 4 == 0 else good)(), "en", f"s{i % 3}") for i in range(400)] + [(900, None, None, None)]
    frame = spark.createDataFrame(made, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 4 != 0) for i in range(200)] + [(5000, True), (1, None)], "doc_id long, good boolean")
    found = {r["doc_id"]: r["kept"] for r in co_training.score_quality(frame, labels).collect()}
    assert np.mean([found[i] == (i % 4 != 0) for i in range(200, 400)]) > 0.95 and len(found) == 401
    assert all(r["kept"] for r in co_training.score_quality(frame, labels.limit(0)).collect())


def test_empty_tables(docs, spark):
    none, content = docs.limit(0), tokenizer_file(WORD_BPE)
    assert line_cleaning.clean_lines(none).count() == line_dedup.drop_shared_lines(none).count() == near_duplicates.near_duplicate_groups(none).count() == 0
    assert prefix_bpe.encode(none, content).count() == token_counts.count_tokens(none, tokenizer_file(BYTE_BPE)).count() == 0
