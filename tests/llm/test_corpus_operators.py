"""The corpus operators against brute force, exact round trips and odd rows.

All texts, addresses, numbers and keys here are made up for the tests.
"""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hourglass.llm import (
    decontamination,
    exact_links,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    secret_spans,
    token_store,
    toxicity,
)
from hourglass.llm.components import connected_components
from hourglass.llm.crf import TokenTagger
from hourglass.llm.perfect_hash import Slots, build
from hourglass.llm.token_ids import encoder, vocabulary_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# The operators' own result names, to clash with theirs.
SCHEMA = "doc_id long, text string, lang string, score double, kept boolean, spans string, tile long"


def words(seed, n):
    rng = random.Random(seed)
    return [rng.choice(["alpha", "beta", "gamma", "delta", "omega", "river", "stone"]) + str(rng.randrange(50)) for _ in range(n)]


def documents(spark, texts, repeat=0):
    rows = [(i, t, None if i % 3 else "en", 1.0, None, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:repeat], SCHEMA)


ODD = [None, "", " \n\t ", "one", "one two three four", "é" * 3000, "word " * 30_000, "\x00 　 \U0001F600"]


def shingles(text):
    w = [x.lower() for x in WORD.findall(text or "")]
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def test_near_duplicates_match_brute_force(spark):
    base = words(1, 120)
    texts = list(ODD) + [" ".join(base)] * 4
    rng = random.Random(2)
    for _ in range(60):  # lightly and heavily edited copies
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = f"edit{rng.randrange(9)}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(k, 40)) for k in range(10, 40)]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert {i: r.component_id for i, r in got.items()} == dict(enumerate(group))
    assert all(r.n_shingles == len(sets[i]) and r.kept == (group[i] == i) for i, r in got.items())


def test_large_groups_are_split_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(exact_links, "PART_ROWS", 5)
    base = words(3, 100)
    texts = [" ".join(base[:k] + [f"new{k}"] + base[k + 1 :]) for k in range(0, 100, 3)]
    got = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r.component_id for r in got} == {0}


def test_every_sketch_coordinate_fills_and_agrees_like_jaccard():
    rng = np.random.default_rng(5)
    common, a, b = (rng.integers(1, 2**63, n, dtype=np.uint64) for n in (600, 200, 200))
    table = near_duplicates.sketches([common[:1], np.append(common, a), np.append(common, b)], 432)
    assert (table != np.uint64(2**64 - 1)).all()
    assert abs((table[1] == table[2]).mean() - 0.6) < 0.1


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(None, 3), (7, 7)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_word_table_gives_the_ids_of_the_library():
    path = vocabulary_path()
    plain = Tokenizer.from_file(path)
    rng = random.Random(4)
    bits = ["a", "B", "'s", "'re", " ", "\n", "\x85", "　", "Σ", "é", "×", "é", "̸", "<", ".", "12",
            "<|endoftext|>", "<|ENDOFTEXT|>", "中", "\U0001F600", "_", "!", "İ", "\x1c"]
    for turn in range(60):
        texts = ["".join(rng.choices(bits if turn % 2 else bits[:16], k=rng.randrange(12))) for _ in range(50)]
        ids, bounds = encoder(path).encode(pa.array(texts))
        for k, one in enumerate(plain.encode_batch(texts, add_special_tokens=False)):
            assert ids[bounds[k] : bounds[k + 1]].tolist() == one.ids, texts[k]


def test_packing_places_every_token_once(spark):
    texts = ODD + [" ".join(words(k, 20 * k)) for k in range(60)]
    rows = packing.pack_documents(documents(spark, texts, repeat=3)).collect()
    plain = Tokenizer.from_file(vocabulary_path())
    pieces = Counter()
    for i, text in enumerate(texts):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            pieces[(i, piece, start, len(part), zlib.crc32(part.tobytes()))] += 2 if i < 3 else 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == pieces
    fill = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill[r.sequence_id]
        fill[r.sequence_id] += r.length
    assert max(fill.values()) <= 2048
    assert len(fill) <= -(-sum(fill.values()) // 2048) + 1


def test_local_search_keeps_all_pieces_and_needs_no_more_bins():
    rng = random.Random(9)
    for _ in range(20):
        lengths = [rng.randint(1, 99) for _ in range(rng.randint(1, 200))]
        first = packing.best_fit(lengths, 100)
        count = len(first)
        better = packing.improve(first, lengths, 100)
        assert sorted(i for b in better for i in b) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in b) <= 100 for b in better) and len(better) <= count


def test_token_store_round_trip(spark):
    texts = ODD + [" ".join(words(k, 30)) for k in range(20)]
    store = token_store.write_token_store(documents(spark, texts, repeat=2))
    got = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in token_store.read_token_store(store).collect())
    plain = Tokenizer.from_file(vocabulary_path())
    expected, start = [], 0
    for i in sorted([*range(len(texts)), 0, 1]):
        ids = np.array(plain.encode(texts[i] or "", add_special_tokens=False).ids + [1], "<u4")
        expected.append((start, i, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == expected
    # Opened again from its folder, it finds all copies of a document without the list of keys.
    later = token_store.open_token_store(spark.newSession(), store.folder)
    asked = later.shards.sparkSession.createDataFrame([(9,), (999,), (0,), (0,), (None,)], "doc_id long")
    some = token_store.read_token_store(later, asked)
    assert sorted(map(tuple, some.select("start", "doc_id", "n_tokens", "ids_crc32").collect())) == [
        row for row in expected if row[1] in (0, 9)
    ]
    assert not [file for file in some.inputFiles() if "/keys/" in file]


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64))
    assert sorted(Slots(build(keys), len(keys)).find(keys).tolist()) == list(range(len(keys)))
    assert build(keys[:0]) == []


def test_quality_counts_match_brute_force(spark):
    rng = random.Random(8)
    texts = ODD + ["a # b | c\n" * 9, "Buy now!! " * 12]
    texts += [" ".join(rng.choices("a b c d e\n f, g.".split(" "), k=rng.randrange(60))) for _ in range(80)]
    docs = quality_rules.with_quality(documents(spark, texts), "q")
    for row in docs.select("doc_id", "q.*").collect():
        text = texts[row.doc_id] or ""
        w = WORD.findall(text)
        windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        repeated = {k for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for k in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars) == (len(w), sum(map(len, w)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
        assert not (row.base_failed and row.kept)


def test_cleaning_removes_lines_and_keeps_prose(spark):
    prose = "The river ran past the old stone mill and on towards the quiet sea."
    more = "Nobody in the village could say when its wheel had last turned."
    texts = [f"{prose}\nHome | News | Sport | About\n{more}", "Home | News | Sport\n" * 9, None]
    kept = quality_rules.clean_documents(documents(spark, texts)).collect()
    assert [(r.doc_id, r.text) for r in kept] == [(0, f"{prose}\n{more}")]


def test_menus_of_all_forms_and_unmarked_lines_are_no_prose(spark):
    prose = "The river ran past the old stone mill and on towards the quiet sea."
    more = "Nobody - not even the miller - could say when its wheel had last turned.\n\nThe Old Mill"
    menus = [
        "Home About Products Contact", "Home \u2022 About us \u2022 Contact", "Home / Shop / Shoes", "Home \u2192 Shop \u2192 Shoes",
        "Home\nAbout us\n\nProducts\nContact\nHelp", "cheap shoes buy shoes online " * 8,
    ]
    texts = [f"{prose}\n{menu}\n{prose[:-1]} today.\n{more}" for menu in menus] + [f"{prose}\n{more}", "Home\nAbout us\nOur shop\n" * 2 + "News\nSport\nWeather\nTravel"]
    rows = quality_rules.with_quality(documents(spark, texts), "q").select("doc_id", "q.cleaned", "q.kept").collect()
    cleaned = {r.doc_id: r.cleaned for r in rows}
    cleaned[4] = cleaned[4].replace("\n\n", "\n", 1)  # the blank line inside the menu stays
    assert [cleaned[i] for i in range(6)] == [f"{prose}\n{prose[:-1]} today.\n{more}"] * 6
    assert cleaned[6] == texts[6] and cleaned[7] == "" and not any(r.kept for r in rows if r.doc_id == 7)


@pytest.mark.parametrize("text", [
    "The catalog in the library lists every book that the town has bought since the war.",
    "She had to log in before noon to read her letters again.",
    "The Old Man Returns\nHe came home late that evening, and nobody was waiting for him at the door.",
    "For the dough you need:\nFlour\nButter\nSugar\nSalt\nMix all of it well, let it rest, and bake it for an hour.",
    "Weigh these first.\n200 g flour\n100 g butter\n2 eggs\n1 pinch of salt\nThen mix them well and wait for an hour.",
    "The loop below counts them.\nfor (i = 0; i < n; i++) {\n  if (a[i] > 0 && b[i] > 0) total += a[i];\n}\nIt ends at n.",
])
def test_prose_lists_titles_and_code_stay_whole(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [r.text for r in quality_rules.clean_documents(docs).collect()] == [text]


def test_personal_data_matches_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    digits = lambda s: re.sub("[^0-9]", "", s)
    anchors = personal_data._anchors()
    rng = random.Random(6)
    bits = ["a", "b@", "@", ".", "c.d", "-", "1", "12", "4111111111111111", " ", "+1", "(", ")", "300", "1.2.3.4", "é"]
    for _ in range(20_000):
        text = "".join(rng.choices(bits, k=rng.randint(1, 12)))
        expected = [("email", *m.span()) for m in email.finditer(text)]
        expected += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
                     if all(int(p) <= 255 for p in m[0].split("."))]
        expected += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                     if 13 <= len(digits(m[0])) <= 19 and personal_data.luhn(digits(m[0]))]
        expected += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                     if 9 <= len(digits(m[0])) <= 15]
        assert [s for s in personal_data.find_spans(text, anchors) if s[0] in personal_data.BASE_KINDS] == expected


def test_personal_data_beyond_the_basic_kinds():
    text = "IBAN: GB82 WEST 1234 5698 7654 32, account no. 12345678, ftp://ann:pw1@host.example"
    spans = {k: text[a:b] for k, a, b in personal_data.find_spans(text, personal_data._anchors())}
    assert spans["iban"] == "GB82 WEST 1234 5698 7654 32"
    assert spans["account"] == "12345678" and spans["login"] == "ann:pw1"


def test_secrets_by_patterns_and_by_the_field(spark):
    rng = random.Random(3)
    key = lambda signs="0123456789abcdef": "".join(rng.choices(signs, k=39)) + "7"
    mixed = "0123456789" * 3 + "abcdefghijKLMNOPQRSTUVWXYZ_"
    texts = ODD + [f'some text token = "{key()}" and call 555-0100-{k} today' for k in range(40)]
    texts += [f'set api_key: "{key(mixed)}" first' for _ in range(40)]
    texts += [f"order 2024-01-{k:02d} weighs 12345678{k} grams" for k in range(10, 30)]
    texts += ["see ghp_16C7e42F292c6912E7710c838347Ae178B4a here"]
    rows = {r.doc_id: r.spans for r in secret_spans.secret_spans(documents(spark, texts)).collect()}
    assert all(rows[i] == [] for i in range(len(ODD)))
    assert all([s.kind for s in rows[i]] == ["assign", "hex"] for i in range(len(ODD), len(ODD) + 40))
    assert [(s.kind, s.start, s.end) for s in rows[len(texts) - 1]] == [("tagged", 4, 44)]
    masked = {r.doc_id: r.text for r in secret_spans.mask_secrets(documents(spark, texts)).collect()}
    assert masked[len(ODD)].startswith('some text token = "<secret>" and call')
    assert masked[0] is None and masked[len(texts) - 1] == "see <secret> here"


def test_field_tags_secrets_without_digits(spark):
    rng = random.Random(5)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    plain = lambda: " ".join(re.sub("[0-9]", "", w) for w in words(rng.random(), 12))
    texts = [f'{plain()} token = "{key()}" {plain()}' for _ in range(60)]
    texts += [f"{plain()} order 2024-01-{k} weighs 1234567{k} grams, getItemCount {plain()}" for k in range(10, 70)]
    tagger = secret_spans.train_tagger(secret_spans.scan_tokens(documents(spark, texts)))
    new = ["curl with Bearer kQZtRwLmNpXyVbHs from there", "the bearer walked past the river and the token stone"]
    rows = secret_spans.scan_tokens(documents(spark, new + texts[60:])).mapInArrow(
        secret_spans._tag(tagger), f"doc_id long, spans {secret_spans.SPANS}").collect()
    assert {r.doc_id: [(s.start, s.end) for s in r.spans] for r in rows if r.spans} == {0: [(17, 33)]}


def test_field_learns_from_the_only_document_with_a_match(spark, monkeypatch):
    monkeypatch.setattr(secret_spans, "TRAINING_DOCUMENTS", 4)
    texts = [f"order 2024-01-{k} weighs 1234567{k} grams" for k in range(10, 90)]
    for place in (0, 40, 80):
        some = texts[:place] + ['token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'] + texts[place:]
        assert secret_spans.train_tagger(secret_spans.scan_tokens(documents(spark, some))) is not None
    assert secret_spans.train_tagger(secret_spans.scan_tokens(documents(spark, texts))) is None


def test_field_learns_from_neighbours():
    # Feature 1 begins a secret; feature 2 continues one but alone means nothing.
    runs = [([2, 4, 1], [1, 2, 0]), ([4, 1, 4], [0, 0, 0])] * 20
    bits, tags = (np.array([r[k] for r in runs]) for k in (0, 1))
    tagger = TokenTagger(3).fit(bits, tags, np.full(len(runs), 3))
    assert tagger.decode([2, 4, 1]) == [1, 2, 0] and tagger.decode([1, 4, 4]) == [0, 0, 0]


def test_toxicity_learns_words_and_sees_through_disguise(spark):
    texts = ODD + [f"{' '.join(words(k, 30))} {'grumbleton' if k % 2 else 'fine'}" for k in range(60)]
    texts += ["you are a grumblefest and a grumblist", "the trash can is by the door", "what an 1d10t and mоrоn"]
    labels = spark.createDataFrame([(len(ODD) + k, k % 2) for k in range(60)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.toxicity_scores(documents(spark, texts), labels).collect()}
    assert len(score) == len(texts) and all(0 <= s <= 1 for s in score.values())
    n = len(texts)
    assert score[n - 3] > 0.7 and score[n - 1] > 0.7 and score[n - 2] < 0.3 and score[0] < 0.3
    none = toxicity.toxicity_scores(documents(spark, ["You stupid idiot", "A fine day"]), labels.limit(0)).collect()
    assert [r.score >= 0.5 for r in sorted(none)] == [True, False]


def test_disguised_insults_and_harmless_phrases():
    matcher = toxicity.build_matcher({toxicity.fold(w).strip(): 3.0 for w in toxicity.INSULTS})
    for text in ("dumba$$", "idi\u00f3t", "id\u200biot", "1d10t!!", "\uff49diot"):
        assert toxicity.match_weight(text, matcher)[0] == 3.0, text
    assert toxicity.match_weight("trash can " * 200_000 + "trash", matcher) == (3.0, 400_001)


def test_rare_insults_enter_the_lexicon(spark):
    texts = [" ".join(words(k, 20)) + (" snargwort" if k < 5 else " beast" if k < 1000 else "") for k in range(2000)]
    lexicon = toxicity.learn_lexicon(documents(spark, texts), {k: int(k < 1000) for k in range(2000)})
    assert "snargwor" in lexicon and "beast " in lexicon


def test_every_unlabelled_document_can_be_drawn(spark):
    texts = [" ".join(words(k, 30)) for k in range(400)]
    described = documents(spark, texts, repeat=3).selectExpr("doc_id", "'s' source", "lang", "text").mapInArrow(
        quality_classifier._describe, quality_classifier._DESCRIBED).repartition(5)
    size = np.array([len(t) for t in texts])
    weights = [np.zeros(4 + len(quality_classifier._CLASSES) + quality_classifier.WORD_SLOTS + 1), np.zeros(quality_classifier.PAGE_SLOTS + 2)]
    weights[1][-2:] = 1000, -100 * np.log1p(np.median(size))  # the page view likes long texts
    rows = quality_classifier._surest_documents(described, weights, 500, [7]).to_pylist()
    sure = 100 * np.log1p(size) - 100 * np.log1p(np.median(size))
    expected = {(k, int(sure[k] > 0)) for k in range(400) if abs(sure[k]) >= np.log(19) and k != 7}
    assert {(r["doc_id"], r["label"]) for r in rows} == expected and {r["view"] for r in rows} == {1}


def test_benchmark_passages_are_found_and_removed(spark):
    items = [(k, " ".join(words(100 + k, 15 + k))) for k in range(12)] + [(90, None), (91, " "), (0, " ".join(words(100, 15)))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    filler = " ".join(words(7, 200))
    texts = ODD + [f"{filler} {items[k][1].upper()} {filler}" for k in range(12)] + [filler]
    changed = items[11][1].split()
    changed[0] = "other"  # 21 of 22 shingles stay
    texts.append(f"{filler} {' '.join(changed)}")
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_passages(docs, benchmark).collect()}
    assert found == {(len(ODD) + k, k) for k in range(12)} | {(len(texts) - 1, 11)}
    left = decontamination.without_benchmark_passages(docs, benchmark)
    assert {r.doc_id for r in left.collect()} == {*range(len(ODD)), len(texts) - 2} and left.columns == docs.columns


def test_documents_shorter_than_a_benchmark_item_are_compared_whole(spark):
    item = words(5, 59)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(words(6, 70))), (3, "two words")], "item_id long, text string")
    docs = documents(spark, [" ".join(item[:55]), " ".join(item[3:]), " ".join(item[:40]), " ".join(item[:4])])
    rows = decontamination.benchmark_passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.n_words, round(r.similarity, 3)) for r in rows) == [
        (0, 1, 0, 55, round(51 / 55, 3)), (1, 1, 0, 56, round(52 / 55, 3))]
    assert {r.doc_id for r in decontamination.without_benchmark_passages(docs, benchmark).collect()} == {2, 3}


def test_licenses_come_from_the_file_or_the_nearest_directory(spark):
    files = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/b/c/x.py", "print(1)"),
        (3, "a/b/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
        (4, "a/y.py", None),
        (5, "a/b/z.py", "# Licensed under the Apache License, Version 2.0.\nprint(2)"),
        (6, "q/w.py", "We licence nothing."),
        (7, None, ""),
    ]
    rows = {r.file_id: r for r in licenses.file_licenses(spark.createDataFrame(files, "file_id long, path string, text string")).collect()}
    assert {i: r.license for i, r in rows.items()} == {
        1: "MIT", 2: "GPL-3.0", 3: "GPL-3.0", 4: "MIT", 5: "Apache-2.0", 6: None, 7: None}
    assert rows[2].licensed_by == "a/b" and rows[5].licensed_by == "a/b/z.py"


def test_classifier_separates_held_out_documents(spark):
    rng = random.Random(12)
    texts = ODD + [
        " ".join(words(k, 40)).capitalize() + "." if k % 2 else " ".join(f"{w}###" for w in rng.choices(words(k, 5), k=40))
        for k in range(200)
    ]
    labels = spark.createDataFrame([(len(ODD) + k, k % 2) for k in range(0, 200) if k % 4 < 2], "doc_id long, quality int")
    score = {r.doc_id: r.score for r in quality_classifier.quality_scores(documents(spark, texts), labels).collect()}
    held = [k for k in range(200) if k % 4 >= 2]
    assert np.mean([(score[len(ODD) + k] > 0.5) == bool(k % 2) for k in held]) > 0.95
    assert len(score) == len(texts) and not any(np.isnan(list(score.values())))


def test_features_are_stored_once_with_their_labels(spark, monkeypatch):
    stored, offered = [], []
    plain, surest = quality_classifier.written, quality_classifier._surest_documents

    def written(df, job, part):
        stored.append(part)
        return plain(df, job, part)

    def seen(free, *rest):
        offered.append(sorted(r.doc_id for r in free.select("doc_id").collect()))
        return surest(free, *rest)

    monkeypatch.setattr(quality_classifier, "written", written)
    monkeypatch.setattr(quality_classifier, "_surest_documents", seen)
    labels = spark.createDataFrame([(0, 1), (1, 0), (1, 0), (2, None), (None, 1)], "doc_id long, quality int")
    scores = quality_classifier.quality_scores(documents(spark, ["a b c", "d e f", "g h i", None]), labels)
    assert scores.count() == 4
    assert stored == ["features"]
    assert offered[0] == [2, 3]


@pytest.mark.parametrize("use", [
    lambda d, o: near_duplicates.near_duplicates(d),
    lambda d, o: near_duplicates.keep_one_of_each(d),
    lambda d, o: packing.pack_documents(d),
    lambda d, o: token_store.read_token_store(token_store.write_token_store(d)),
    lambda d, o: quality_rules.clean_documents(d),
    lambda d, o: personal_data.personal_data(d),
    lambda d, o: secret_spans.secret_spans(d),
    lambda d, o: secret_spans.mask_secrets(d),
    lambda d, o: toxicity.toxicity_scores(d, o),
    lambda d, o: quality_classifier.quality_scores(d, o),
    lambda d, o: decontamination.benchmark_passages(d, o),
    lambda d, o: decontamination.without_benchmark_passages(d, o),
])
def test_empty_tables_give_empty_results(spark, use):
    other = spark.createDataFrame([], "doc_id long, toxic int, quality int, item_id long, text string")
    assert use(documents(spark, []), other).collect() == []
