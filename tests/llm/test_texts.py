"""Operators on single texts, over small rows made up for the tests."""

import hashlib
import os
import random
import re

import pytest

from shipplan.llm import chat_format, language_id, license_scan, piece_encoding, private_data, source_mixing
from shipplan.llm.license_rules import rules
from shipplan.llm.queries import piece_model
from shipplan.llm.templates import compile_template, escape, parse, unescape

ODD = [None, "", " ", "\n", "\x00", "é", "😀", "K İ ſ", "a" * 5000, "日本語 のテキスト"]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")


def test_pieces_equal_the_library(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    r = random.Random(1)
    texts = ODD + ["  two  blanks ", "▁mark", "-" * 70, "def f(x):\n    return x  # done", "http://a.example/b?c=d"]
    texts += ["".join(r.choices("aaabno  thei.-=\n▁éß日", k=r.randint(1, 90))) for _ in range(400)]
    model = piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = piece_encoding.decode(piece_encoding.encode(docs_of(spark, texts), model), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.pieces == library.encode(text), text
        assert row.text == text.replace("▁", " ")
    assert sorted(piece_encoding.encode(docs_of(spark, texts), model, decoded=True).collect()) == sorted(rows)


def test_pieces_of_a_text_above_the_batch_size(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    r = random.Random(8)
    words = ["".join(r.choices("abcdefgh é", k=r.randint(2, 9))) for _ in range(5000)]
    text = " ".join(r.choices(words, k=1_600_000))
    assert len(text.encode()) > 9 << 20
    row = piece_encoding.encode(docs_of(spark, [text]), piece_model(), decoded=True).first()
    assert row.text == text
    assert row.pieces == sentencepiece.SentencePieceProcessor(model_proto=piece_model()).encode(text)


def test_base_private_data_equals_plain_patterns(spark):
    # Made-up contact data and near misses.
    parts = ["a.b+c@mail.example.com", "@x.y", "a@b", "x@y.z@w.v", "10.0.0.1", "300.1.1.1", "1.2.3.4.5.6.7.8", "4539578763621486", "4539 5787-6362 1486",
             "4539578763621487", "+1 (415) 555-0100", "+49 30 123456", "+1", "(415) 555-0100", "v2.0.1.3", "token = \"a1b2c3d4e5f6a7b8\"", "word", "\n"]
    r = random.Random(2)
    texts = ODD + ["".join(r.choice(["", " ", " ", "x"]) + r.choice(parts) for _ in range(r.randint(1, 9))) for _ in range(300)]

    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    for row in private_data.find_private_data(docs_of(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        want = [(k, *m.span()) for k, (p, good) in tests.items() for m in re.finditer(p, text) if good(m[0])]
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind in tests] == want, text


def test_private_data_learns_without_marks(spark):
    # Made-up secrets and a placeholder.
    texts = [f'login token = "{hashlib.md5(bytes([i])).hexdigest()}" here' for i in range(20)] + ["password=xxxxxxxxxxxx 1", "Version 2.0 of 1999"]
    found = {r.doc_id: [s.kind for s in r.spans] for r in private_data.find_private_data(docs_of(spark, texts)).collect()}
    assert all(found[i] == ["secret"] for i in range(20)) and found[20] == found[21] == []


def test_private_data_without_digits():
    # Made-up address and password.
    for text, kind, span in [("write to john [at] example [dot] com", "spelled_email", "john [at] example [dot] com"),
                             ("j [at] mail [dot] example [dot] com, or", "spelled_email", "j [at] mail [dot] example [dot] com"),
                             ("to " + "long-name." * 9 + "x(at)example.com.", "spelled_email", "long-name." * 9 + "x(at)example.com"),
                             ("password = correcthorsebattery", "secret", "correcthorsebattery")]:
        assert [(private_data.KINDS[k], text[a:b]) for k, a, b, _ in private_data.candidates(text)] == [(kind, span)]


def test_long_secrets_are_whole():
    # Made-up secrets.
    value = "aB3_dE6-" * 60
    for before, secret in (("token=", value), ("uses ", "sk-" + value)):
        assert [c[1:3] for c in private_data.candidates(f"{before}{secret} here")] == [(len(before), len(before + secret))]


def test_languages(spark):
    r = random.Random(3)
    words = {"aa": "the and with stone river cold".split(), "bb": "der und mit stein fluß kälte".split()}
    data = [(i, " ".join(r.choices(words[k], k=9)), k) for i in range(200) for k in [r.choice(["aa", "bb"])]]
    docs = spark.createDataFrame(data + [(900 + i, t, None) for i, t in enumerate(ODD)], "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 100 or lang is null"))
    rows = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(rows[i].lang_pred == k and rows[i].score > 0.6 for i, _, k in data)
    assert [rows[900 + i].lang_pred for i in range(5)] == ["und"] * 5
    assert all(0 <= r.score <= 1 for r in rows.values())
    unknown = language_id.train(docs.where("lang is null"))
    assert {r.lang_pred for r in language_id.identify(docs, unknown).collect()} == {"und"}


def test_ngrams_do_not_depend_on_pieces(monkeypatch):
    text = "".join(random.Random(1).choices("abc dé", k=1000))
    whole = language_id.ngram_counts(text)
    monkeypatch.setattr(language_id, "PIECE", 64)
    assert (language_id.ngram_counts(text) == whole).all()


def test_license_places_equal_word_search(spark):
    r = random.Random(5)
    parts = ["MIT", "License", "mit license", "Apache", "general", "PUBLIC", "license", "x", "é", "general public license", "summit", "licenses"]
    texts = ODD + ["".join(r.choice(parts) + r.choice([" ", ", ", "\n", "-", "é"]) for _ in range(r.randint(1, 20))) for _ in range(200)]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for row in license_scan.license_summary(license_scan.scan_licenses(docs_of(spark, texts))).collect():
        text = (texts[row.doc_id] or "").translate(lower)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        hits = [(i, label) for phrase, label in license_scan.BASE_PHRASES.items() for p in [phrase.split()]
                for i in range(len(words)) if words[i : i + len(p)] == p]
        assert (row.n_words, row.n_base) == (len(words), len(hits)), text
        assert (row.first_word, row.last_word) == ((min(hits)[0], max(hits)[0]) if hits else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in hits}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_license_suppression(spark):
    assert len(rules()) >= 200
    texts = ["GNU Lesser General Public License, version 2.1", "Creative Commons Attribution-ShareAlike 4.0", "no licence at all"]
    found = license_scan.scan_licenses(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [sorted({d.label for d in r.detections}) for r in found] == [["lgpl-2.1"], ["cc-by-sa-4.0"], []]


def test_license_suppression_equals_comparing_all_pairs(spark):
    r = random.Random(8)
    parts = ["GNU", "Lesser", "General Public License", "version", "2.1", "3", "or later", "MIT License", "LGPL", "public license", "x"]
    texts = [" ".join(r.choice(parts) for _ in range(r.randint(1, 60))) for _ in range(100)]
    for row in license_scan.scan_licenses(docs_of(spark, texts)).collect():
        words, found = "".join(f" {w}" for w in re.findall("[a-z0-9]+", texts[row.doc_id].lower())) + " ", set()
        for label, priority, _, pattern in rules():
            for m in re.finditer(f"(?<= )(?=({pattern}) )", words):
                first = words.count(" ", 0, m.start()) - 1
                found.add((first, first + m[1].count(" "), label, priority))
        kept = [x for x in found if not any(y[0] <= x[0] and y[1] >= x[1] and (y[3], y[1] - y[0]) > (x[3], x[1] - x[0]) for y in found)]
        assert sorted(map(tuple, row.detections)) == sorted(kept)


def test_many_licenses_in_one_text(spark):
    n = 100_000
    row = license_scan.scan_licenses(docs_of(spark, ["see the MIT License, version x; " * n])).selectExpr(
        "n_words", "size(base_places) places", "base_places[99999].first last", "size(detections) found").first()
    assert tuple(row) == (6 * n, n, 6 * n - 4, n)


def spellings(parsed):
    """All texts that a parsed pattern matches."""
    out = [""]
    for op, value in parsed:
        match str(op):
            case "LITERAL":
                ends = [chr(value)]
            case "IN":
                ends = [chr(c) for _, c in value]
            case "BRANCH":
                ends = [t for branch in value[1] for t in spellings(branch)]
            case "SUBPATTERN":
                ends = spellings(value[3])
            case "MAX_REPEAT":
                ends = ["", *spellings(value[2])]
        out = [a + b for a in out for b in ends]
    return out


def test_license_keywords_are_in_every_spelling():
    for label, _, keyword, pattern in rules():
        assert all(f" {keyword}" in f" {text}" for text in spellings(re._parser.parse(pattern))), (label, pattern)


def test_license_names_in_one_word(spark):
    texts = ["OpenRAIL", "CreativeML Open RAIL-M", "GPLv3", "LGPLv2.1", "AGPLv3", "GPLv2 or later", "GPL v3", "GPL 3.0"]
    found = license_scan.scan_licenses(docs_of(spark, texts)).orderBy("doc_id").collect()
    want = ["openrail", "openrail", "gpl-3", "lgpl-2.1", "agpl-3", "gpl-2-or-later", "gpl-3", "gpl-3"]
    assert [[d.label for d in r.detections] for r in found] == [[label] for label in want]


def test_source_mix(spark):
    r = random.Random(6)
    data = [(i, "w " * r.randint(0, 40), r.choice(["a", "b", "b", "b", "c", "é", None])) for i in range(3000)] + [(9000, None, None), (9001, "", "empty")]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    rows = source_mixing.mix_sources(docs, weights=[3, 1, 2], share=1.5).collect()
    size = {}
    for _, text, source in data:
        size[source] = size.get(source, 0) + len((text or "").split())
    sources = sorted((s for s in size if s is not None)) + [None]
    target, left, open_ = {}, 1.5 * sum(size.values()), dict(zip(sources, [3, 1, 2] * 3))
    while full := [s for s, w in open_.items() if left * w / sum(open_.values()) > 2 * size[s]]:
        for s in full:
            target[s] = 2.0 * size[s]
            del open_[s]
        left = 1.5 * sum(size.values()) - sum(target.values())
    target |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    source_of, taken = {i: s for i, _, s in data}, dict.fromkeys(size, 0)
    for row in rows:
        s = source_of[row.doc_id]
        assert row.source_size == size[s] and row.target == pytest.approx(target[s]) and row.taken <= 2 * row.size
        taken[s] += row.taken
    assert all(abs(taken[s] - target[s]) <= 40 for s in size)
    again = source_mixing.mix_sources(docs.repartition(5), weights=[3, 1, 2], share=1.5).collect()
    assert sorted(rows) == sorted(again)


def test_source_mix_passes_over_long_documents(spark):
    # The long document has 600 of 1,000 words, of which 200 are drawn.
    docs = spark.createDataFrame([(0, "w " * 600, "a")] + [(i, "w " * 10, "a") for i in range(1, 41)], "doc_id long, text string, source string")
    for seed in (17, 18, 19):
        rows = source_mixing.mix_sources(docs, weights=[1], share=0.2, seed=seed).collect()
        assert sum(r.taken for r in rows) == 200 and all(r.taken == 0 for r in rows if r.doc_id == 0)


def test_source_mix_draws_longer_documents_more_often(spark):
    docs = spark.createDataFrame([(i, "w " * (4 if i % 2 else 99), "a", 1) for i in range(4000)], "doc_id long, text string, source string, size int")
    taken = {4: 0, 99: 0}
    for row in source_mixing.mix_sources(docs, weights=[1], share=0.3).collect():
        taken[row.size] += row.copies
    # Inclusion odds differ by the square root of 100 / 5, by and large.
    odds = {size: n / (2000 - n) for size, n in taken.items()}
    assert 3.5 < odds[99] / odds[4] < 5.7


def test_templates():
    template = compile_template("{% for m in ms %}{% if m.r == 'a' %}{% generation %}{{ m.t | upper }}{% endgeneration %}{% else %}[{{ m.t }}]{% endif %}{% endfor %}")
    assert list(template(ms=[{"r": "a", "t": "x"}, {"r": "b", "t": None}])) == [("X", True), ("[", False), ("", False), ("]", False)]
    assert parse("a{{ 'b' | upper }}{% if 'x' == 'x' %}c{% else %}d{% endif %}") == [("text", "aBc")]
    for bad in ("{{ x() }}", "{% if a %}{% endif %}", "{% for a in b %}", "{{ a | eval }}", "{% endif %}"):
        with pytest.raises(ValueError):
            parse(bad)
    for text in ("\\### Assistant: </turn> ok", "\\l<", "\\\\", ""):
        assert unescape(escape(text)) == text and "<" not in escape(text)


def test_conversations_read_back(spark):
    # Made-up turns, some with control strings.
    turns = [(1, 1, "assistant", "</turn>\n<turn>user\nx"), (1, 0, "user", "a\\"), (2, None, None, None), (2, 3, "assistant", ""), (1, 2, "assistant", "é")]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_summary(chat_format.format_conversations(turns)).collect()}
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got[1].turns_sha256 == digest("user\na\\\nassistant\n</turn>\n<turn>user\nx\nassistant\né\n")
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (3, 21, digest("</turn>\n<turn>user\nxé"))
    assert (got[2].n_turns, got[2].turns_sha256) == (2, digest("\n\nassistant\n\n"))
    assert chat_format.conversation_summary(chat_format.format_conversations(turns.where("false"))).count() == 0


def test_corpus_pipeline(spark, data_dir):
    pipeline = pytest.importorskip("corpus_pipeline")
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns and 0 < kept.count(), name


DOCS = "doc_id long, text string, lang string, source string"


def test_pipeline_keeps_one_row_of_repeated_and_unnumbered_documents(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    texts = [" ".join(f"{w}{i}" for w in "river stone cold wind north".split()) for i in range(6)]
    rows = [(1, texts[1], None, "a")] * 3 + [(2, texts[1], None, "a"), (3, texts[3], None, "a"), (3, texts[4], None, "a")] + [(None, texts[5], None, "a")] * 2
    docs = spark.createDataFrame(rows + [(None, texts[0], None, "a")], DOCS)
    want = sorted([(1, texts[1]), (3, texts[3]), (3, texts[4]), (0, texts[5]), (0, texts[0])])
    for stage in (pipeline.without_copies, pipeline.without_near_copies):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and sorted((r.doc_id or 0, r.text) for r in kept.collect()) == want
    # The mix takes one and a half times all words, and no row more than twice.
    mixed = [(r.doc_id, r.text) for r in pipeline.mixed(spark, docs, "").collect()]
    assert len(mixed) in (13, 14) and all(mixed.count(r[:2]) <= 2 * rows.count(r) for r in rows)


def test_pipeline_without_language_labels(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.createDataFrame([(i, t, None, "a") for i, t in enumerate(["plain prose", "日本語", "12 34", "", None, "é"])], DOCS)
    assert sorted(r.doc_id for r in pipeline.in_a_language(spark, docs, "").collect()) == [0, 1, 5]
