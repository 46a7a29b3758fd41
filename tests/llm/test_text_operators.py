"""The text operators against brute force, the tokenizer libraries and held-out labels. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import unicodedata
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ratebook.llm import components, fingerprints, jaccard_join, packing, quality_rules, quotations, secret_scan, sentence_pieces, token_counts, toxicity, url_filters

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, n_words long, tokens string"


def words(random_: random.Random, n: int) -> str:
    return " ".join(random_.choice("abcdefghijklmnop") * random_.randint(1, 3) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Odd texts: null, empty, blank, short, repeated, very long, near copies, unusual characters."""
    r = random.Random(5)
    base = words(r, 120)
    near = [base + f" end{i}" for i in range(6)]
    odd = [None, "", "  \n\t", "one", "One", "one two\nthree", base, base, base.upper(), words(r, 30_000), "é́ 中文 😀 don't\x00 x", "same line\n" * 9, "x|" * 40]
    return odd + near + [words(r, r.randint(1, 40)) for _ in range(30)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use for other things."""
    return spark.createDataFrame([(3 * i, text, None, None, "mine") for i, text in enumerate(texts)], SCHEMA).repartition(3)


def test_quality_measures_equal_brute_force(docs, texts):
    rows = {row["doc_id"] // 3: row for row in quality_rules.ledger(docs).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        found = WORD.findall(text)
        windows, covered, seen, repeated = defaultdict(list), set(), set(), 0
        for at in range(len(found) - 4):
            windows[tuple(found[at : at + 5])].append(at)
        for places in windows.values():
            if len(places) > 1:
                covered.update(at + k for at in places for k in range(5))
        for line in text.split("\n"):
            if WORD.search(line):
                repeated += line in seen
                seen.add(line)
        expected = (len(found), sum(map(len, found)), sum(map(text.count, "#*$%&|<>")), repeated, len(covered))
        assert tuple(rows[i][1:6]) == expected, text[:50]


def test_ablation_counts_what_each_rule_rejects_alone(docs):
    rows = quality_rules.ledger(docs)
    bits = [row["failed"] for row in rows.collect()]
    for row in quality_rules.ablation(rows, "v1").collect():
        bit = 1 << list(quality_rules.RULES).index(row["rule"])
        assert (row["failing"], row["rejected_alone"]) == (sum(bool(x & bit) for x in bits), bits.count(bit))
    assert quality_rules.keep_good(docs).columns == docs.columns


def test_similar_documents_equal_brute_force(docs, texts):
    sets = []
    for text in texts:
        found = WORD.findall("".join(x.lower() if x.isascii() else x for x in text or ""))
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = {row["doc_id"] // 3: (row["n_shingles"], row["component_id"] // 3) for row in jaccard_join.similar_documents(docs).collect()}
    assert found == {i: (len(own), label[i]) for i, own in enumerate(sets)}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 300)]
    found = dict(components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_secrets_and_redaction(spark):
    key = "AKIA" + "ABCDEFGH12345678"  # made up for the test, like the values below
    rows = [(1, f'é password: "hunter2hunter2" {key}'), (2, "token=short"), (3, None), (4, "0123456789abcdef" * 2), (5, "x q8Zr2LkV9pTn4WsY7bHd3 y"), (6, "plain words only")]
    found = {row["doc_id"]: row["secrets"] for row in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(x["start"], x["kind"], x["end"]) for x in found[1]] == [(2, 0, 27), (29, 1, 49)]
    assert [x["kind"] for x in found[4]] == [2] and [x["kind"] for x in found[5]] == [3]
    assert not (found[2] or found[3] or found[6])
    clean = {row["doc_id"]: row["text"] for row in secret_scan.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[1] == 'é [SECRET]" [SECRET]' and clean[3] is None and clean[6] == "plain words only"


def entropy_finds(spark, strings: list[str]) -> list[str]:
    """The strings, each a text of its own, that the entropy scan finds whole."""
    rows = spark.createDataFrame([(i, f"see {x} here") for i, x in enumerate(strings)], "doc_id long, text string")
    found = {row["doc_id"]: [(x["start"], x["kind"], x["end"]) for x in row["secrets"]] for row in secret_scan.find_secrets(rows).collect()}
    return [x for i, x in enumerate(strings) if (4, 3, 4 + len(x)) in found[i]]


def test_random_keys_may_have_slashes_and_known_words(spark):
    r = random.Random(8)
    base64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    made = ["".join(r.choices(base64, k=n)) for n in (40, 64, 88, 344) for _ in range(50)]  # made-up keys
    made += [made[0][:20] + word + made[0][20:] for word in ("example", "0123456789")]
    assert entropy_finds(spark, made) == made
    harmless = ["/src/main/java/LongName2/v2/2nd_Part", "/en/Travel/guides-2024/Summer/", base64, "123e4567-e89b-12d3-a456-426614174000"]
    assert entropy_finds(spark, harmless) == []


def test_random_keys_of_one_case_may_have_joints(spark):
    r = random.Random(9)
    small, large, hexadecimal = "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "abcdef0123456789"
    made = [start + "".join(r.choices(letters, k=32)) for start, letters in (("key-", small), ("KEY_", large), ("id=", small)) for _ in range(50)]  # made-up keys
    made += ["key-" + "".join(r.choices(hexadecimal, k=28)) for _ in range(50)]
    made += ["-".join("".join(r.choices(small, k=8)) for _ in range(4)) for _ in range(50)]
    assert len(entropy_finds(spark, made)) >= 0.97 * len(made)  # a few random strings stay below the limits by chance
    assert entropy_finds(spark, ["guide-to-the-quiet-gardens-2024", "the_2nd_edition_of_our_handbook_v2", "2024-01-15_12-30-45_backup"]) == []


def base_spans_by_hand(text: str) -> list[tuple[int, int, int]]:
    """Matches of the three patterns, each searched from left to right."""
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(x.start(), 0, x.end()) for x in assign.finditer(text) if len(x[1]) >= 8]
    found += [(x.start(), 1, x.end()) for x in re.finditer("AKIA[A-Z0-9]+", text) if len(x[0]) >= 16]
    return sorted(found + [(x.start(), 2, x.end()) for x in re.finditer("[0-9a-f]+", text) if len(x[0]) >= 32])


def test_texts_with_many_secrets_equal_brute_force(spark):
    r = random.Random(10)
    parts = ["é ", "token=", "abcdef0123456789" * 2, "AKIA" + "A1" * 8, 'PassWord": "', "hunter2hunter2", " ", "\n", "中", "apikey:short ", "secret = "]  # made-up values
    texts = ["".join(r.choices(parts, k=n)) for n in (0, 3, 20, 200, 1999, 6000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: [tuple(x) for x in row["secrets"]] for row in secret_scan.find_secrets(rows).collect()}
    clean = {row["doc_id"]: row["text"] for row in secret_scan.redact(rows, mark="#").collect()}
    for i, text in enumerate(texts):
        assert [x for x in found[i] if x[1] < 3] == base_spans_by_hand(text)
        expected, at = "", 0
        for start, _, end in found[i]:
            expected += text[at:start] + "#" if start >= at else ""
            at = max(at, end)
        assert clean[i] == expected + text[at:]


def test_random_keys_of_letters_alone(spark):
    r = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyz"
    mixed = ["".join(r.choices(letters + letters.upper(), k=40)) for _ in range(100)]  # made-up keys
    small = ["".join(r.choices(letters, k=64)) for _ in range(100)]
    assert len(entropy_finds(spark, mixed)) >= 95 and len(entropy_finds(spark, small)) >= 80
    words = ["getElementsByTagNameAndClassName", "Donaudampfschifffahrtsgesellschaft", "internationalizationandlocalization", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "AbstractSingletonProxyFactoryBean", "a" * 50]
    assert entropy_finds(spark, words) == []


def test_secret_key_beside_an_access_key(spark):
    access, secret = "AKIA" + "ABCDEFGH12345678", "q8Zr2LkV9pTn4WsY7bHd3mXc6JfG1aQe5RtU0iOz"  # made up for the test
    rows = spark.createDataFrame([(i, f"é {access}{joint}{secret} end") for i, joint in enumerate("/=+_-")] + [(9, f"{secret}/{access} password={secret}")], "doc_id long, text string")
    found = {row["doc_id"]: [(x["start"], x["kind"], x["end"]) for x in row["secrets"]] for row in secret_scan.find_secrets(rows).collect()}
    assert all(found[i] == [(2, 1, 22), (22, 3, 63)] for i in range(5))
    assert found[9] == [(0, 3, 41), (41, 1, 61), (62, 0, 111)]
    assert all(secret not in row["text"] for row in secret_scan.redact(rows).collect())


def test_fingerprints(docs, texts):
    rows = {row["doc_id"] // 3: row for row in fingerprints.compared_with_edit(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert (rows[i]["n_chars"], rows[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= rows[i]["near_edited"] <= 1 and 0 <= rows[i]["near_next"] <= 1
    assert rows[6]["fingerprint"] == rows[7]["fingerprint"] != rows[8]["fingerprint"]


def fingerprint_by_hand(text: str) -> list[int]:
    """The sums of a text's passages, each hashed twice."""

    def sums(passages: list[str], shifts: range | tuple[int, int], mask: int) -> list[int]:
        hashes = [(first := xxhash.xxh64_intdigest(x.encode(), 42), xxhash.xxh64_intdigest(b"second", first)) for x in passages]
        return [len(passages), *(sum(pair[k] >> shift & mask for pair in hashes) for k in range(2) for shift in shifts)]

    sentences = [x.strip(" ") for x in re.split("[.!?\n]", text) if x.strip(" ")]
    return [*sums(sentences, range(31), 1 | 1 << 31), *sums([x for x in text.split("\n") if x], (0, 33), 2**31 - 1)]


def test_fingerprints_are_sums_over_passages(spark, texts):
    made = {"a": "One. Two.\nThree.\n\nFour", "b": "Four\nThree.\nOne. Two.", "c": "One. Two.\nFour", "d": "Three.", "e": "Two. One.\nThree.\nFour", **{str(i): x or "" for i, x in enumerate(texts[:20])}}
    found = {row["name"]: row["vector"] for row in fingerprints.fingerprint(spark.createDataFrame(list(made.items()), "name string, text string"), ["name"], "text").collect()}
    assert found == {name: fingerprint_by_hand(text) for name, text in made.items()}
    assert found["a"] == found["b"] != found["e"]  # paragraphs in another order, and another paragraph
    assert (np.array(found["c"]) + np.array(found["d"]) == np.array(found["a"])).all()


def test_neighbours_of_ids_that_lie_anywhere(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 8)
    ids = [-(2**63), *range(100, 160), 10**12, *range(2**60, 2**60 + 9), 2**63 - 1]
    rows = fingerprints.with_next_text(spark.createDataFrame([(x, str(x)) for x in reversed(ids)], "doc_id long, text string")).where("not borrowed").collect()
    assert {row["doc_id"]: row["next_text"] for row in rows} == {a: str(b) for a, b in zip(ids, ids[1:] + ids[:1], strict=True)}
    sizes = Counter(row["range"] for row in rows)
    assert len(sizes) > 4 and max(sizes.values()) <= 24


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
def test_packing_separates_words_where_the_tokenizer_does():
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library, ids = Tokenizer.from_file(path), packing.WordIds(path)
    separators = [chr(code) for code in range(0x3100) if unicodedata.category(chr(code))[0] in "CZ"]
    made = [form.format(x) for x in separators for form in ("one{0}two", "one {0} Two!", "{0}", "a{0}\x1cb")]
    assert [np.frombuffer(ids.encode(x), dtype="<u4").tolist() for x in made] == [library.encode(x, add_special_tokens=False).ids for x in made]


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
def test_token_counts_equal_the_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    r = random.Random(1)
    parts = ["'", "s", "re", " ", "  ", "\n", "é", "中", "٣", "1", "!", "😀", "\x85", "the", "<|endoftext|>", "​", "'ll"]
    made = ["".join(r.choices(parts, k=r.randint(0, 20))) for _ in range(3000)]
    assert token_counts.Counter(path).count(pa.array(made)).tolist() == [len(library.encode(x).ids) for x in made]
    counts = {row["doc_id"] // 3: row["n_tokens"] for row in token_counts.with_token_counts(docs, path).collect()}
    assert counts == {i: len(library.encode(x or "").ids) for i, x in enumerate(texts)}


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
def test_sentence_pieces_equal_the_library_and_decode(docs, texts):
    import sentencepiece

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = sentence_pieces.Pieces(sentence_pieces.model_bytes(path))
    unbroken = "a" * 3000 + "中x" * 300
    assert list(pieces.stream(iter(" " + unbroken))) == library.encode(unbroken)
    encoded = sentence_pieces.encode_documents(docs, path)
    assert {row["doc_id"] // 3: row["piece_ids"] for row in encoded.collect()} == {i: library.encode(x or "") for i, x in enumerate(texts)}
    assert {row["doc_id"] // 3: row["text"] for row in sentence_pieces.decode_documents(encoded, path).collect()} == {i: x or "" for i, x in enumerate(texts)}


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
def test_packing_places_every_piece_once(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library, rows = Tokenizer.from_file(path), packing.pack_documents(docs, path, capacity=64).collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        own[row["doc_id"] // 3].append((row["piece"], row["start"], row["length"], row["ids_crc32"]))
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert sorted(own[i]) == [(k, at, len(ids[at : at + 64]), zlib.crc32(ids[at : at + 64].tobytes())) for k, at in enumerate(range(0, len(ids), 64))]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_plan_is_best_fit_decreasing():
    r = random.Random(2)
    for _ in range(50):
        lengths = sorted((r.randint(1, 20) for _ in range(60)), reverse=True)
        bins: list[int] = []
        for length in lengths:
            fitting = [i for i, left in enumerate(bins) if left >= length]
            at = min(fitting, key=lambda i: bins[i]) if fitting else len(bins)
            bins[at : at + 1] = [(bins[at] if fitting else 20) - length]
        plan = packing.plan({x: lengths.count(x) for x in set(lengths)}, 20)
        used = {sequence + k for _, first, last, sequence, _, each in plan for k in range(-(-(last - first) // each))}
        assert len(used) == len(bins)


def test_toxicity_on_held_out_texts():
    r = random.Random(4)
    insults = ["grumbler", "grumblish", "grumbling"]  # made-up words that stand for insults
    made = [(words(r, 80), i % 2) for i in range(500)]
    made = [(text.replace(" ", f" {r.choice(insults)} ", 2) if toxic else text, toxic) for text, toxic in made]
    model = toxicity.fit([x for x, _ in made[:400]], [y for _, y in made[:400]])
    right = [(score >= 0.5) == bool(y) for score, (_, y) in zip(model.score(pa.array([x for x, _ in made[400:]])), made[400:], strict=True)]
    assert np.mean(right) > 0.95
    assert model.score(pa.array([None, "", "123"], pa.string())).max() < 0.5


def test_block_decisions_reach_aliases(spark):
    page = lambda n, url, to=None: (n, url, f'<head><link rel="canonical" href="{to}"></head>' if to else None)
    rows = [page(1, "https://a.net/es/1"), page(2, "http://b.org/1", "https://a.net/es/1"), page(3, "http://c.org/x?y"), page(4, None), page(5, "nonsense"), page(6, "http://d.org/", "http://e.com/")]
    redirects = spark.createDataFrame([("http://c.org/x?y", "http://b.org/1"), ("http://d.org/", "http://a.net/fr/")], "source string, target string")
    found = {row["page_id"]: (row["rule"], row["verdict"]) for row in url_filters.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), redirects).collect()}
    assert found == {1: ("net/es/", "block"), 2: (None, "block"), 3: (None, "block"), 4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow")}


def test_aliases_have_queries_and_relative_links(spark):
    page = lambda n, url, to: (n, url, f'<link href="{to}" rel=canonical>')
    rows = [page(1, "http://a.org/view?id=1", "http://a.net/fr/1"), page(2, "http://a.org/view?id=2", ""), page(3, "http://b.net/x/y?z#top", "/es/p"), page(4, "http://b.net/other", "//c.org/q?a=1&amp;b=2")]
    rows += [page(5, "http://c.org/q?a=1&b=2", "http://b.net/es/"), page(6, "http://b.net/es2/x", "../y"), page(7, "http://d.org", "p?q"), page(8, "http://d.org/p?q", "mailto:x"), page(9, "http://d.org/p", "?q"), (10, "http://a.org/view?id=1#part", None)]
    redirects = spark.createDataFrame([("http://d.org/p?q", "http://b.net/es/")], "source string, target string")
    found = {row["page_id"]: row["verdict"] for row in url_filters.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), redirects).collect()}
    assert [n for n, verdict in sorted(found.items()) if verdict == "block"] == [1, 3, 4, 5, 7, 8, 9, 10]


def test_only_lines_of_other_messages_are_taken_out(spark):
    # Made-up messages that quote each other, an example and a document.
    talks = ["Why does this fail?\n>>> int('x')\n> The docs say: use int.\nThanks", "> Why does  this fail?\n>\n> The docs say: use int.\nIt has no digits", "> nobody said this\nHm", ">> Why does this fail?\n> It has no digits\n>>> int('x')\nI see"]
    rows = spark.createDataFrame([(1, turn, "user", text) for turn, text in enumerate(talks)], "conv_id long, turn int, role string, text string")
    found = {row["turn"]: row["text"] for row in quotations.ordered_conversations(rows).collect()}
    assert found == {0: talks[0], 1: "> The docs say: use int.\nIt has no digits", 2: talks[2], 3: ">>> int('x')\nI see"}


def test_texts_without_quotations_equal_brute_force(spark):
    r = random.Random(12)
    lines = ["yes", "no", "Why  not?", "why not?", "", "so it is"]  # made-up lines
    marked = lambda: "".join(r.choices(["", "> ", ">> ", ">"], [5, 3, 1, 1])) + r.choice(lines)
    talks = {(conversation, turn): "\n".join(marked() for _ in range(r.randint(1, 5))) for conversation in range(12) for turn in range(6)}
    plain = lambda line: " ".join(re.sub("^(?:>[ \t]?)+", "", line).lower().split())
    expected = {}
    for (conversation, turn), text in talks.items():
        earlier = {plain(x) for before in range(turn) for x in talks[conversation, before].split("\n") if not x.startswith(">")} - {""}
        own = text.split("\n")
        if any(x.startswith(">") and plain(x) in earlier for x in own):
            own = [x for x in own if not x.startswith(">") or plain(x) not in earlier | {""}]
        expected[conversation, turn] = "\n".join(own).strip(" ")
    rows = spark.createDataFrame([(*key, "user", text) for key, text in talks.items()], "conv_id long, turn int, role string, text string")
    assert {(row["conv_id"], row["turn"]): row["text"] for row in quotations.ordered_conversations(rows).collect()} == expected


def test_replies_follow_quotations(spark):
    # A made-up exchange in which turn 3 answers turn 0.
    rows = [(1, 0, "user", "Hello there\nHow are  you?"), (1, 1, "assistant", "> how are you?\nFine"), (1, 2, "user", ">> how are you?\n> Fine\nGood"), (1, 3, "user", "> Hello there\nAgain"), (1, 4, None, None)]
    found = {row["turn"]: (row["text"], row["reply_to"], row["thread"], row["depth"]) for row in quotations.ordered_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert found == {0: ("Hello there\nHow are  you?", None, 0, 0), 1: ("Fine", 0, 0, 1), 2: ("Good", 1, 0, 2), 3: ("Again", 0, 0, 1), 4: ("", None, 4, 0)}


def test_replies_follow_deeper_quotations(spark):
    # Made-up exchanges: in the first, the message in between has no text of its own; in the second, two have the same text.
    talks = [
        ["Any news?", "> Any news?", ">\n>> Any news?\nNone yet"],
        ["Red?", "> Red?\nyes", "Blue?", "> Blue?\nyes", "> yes\n>> Red?\nhm", "> yes\n>> Blue?\nhm", "> hm\n>> yes\n>>> Blue?\nwell", "> hm\n>> yes\nso", "> yes\nfine"],
    ]
    rows = [(conversation, turn, "user", text) for conversation, texts in enumerate(talks) for turn, text in enumerate(texts)]
    found = {(row["conv_id"], row["turn"]): row["reply_to"] for row in quotations.replies(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert found == {(0, 1): 0, (0, 2): 0, (1, 1): 0, (1, 3): 2, (1, 4): 1, (1, 5): 3, (1, 6): 5, (1, 7): 4, (1, 8): 1}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (quality_rules.ledger(none), jaccard_join.similar_documents(none), secret_scan.redact(none), fingerprints.compared_with_edit(none), quality_rules.keep_good(none)):
        assert result.count() == 0
    if TOKENIZERS:
        assert packing.pack_documents(none, os.path.join(TOKENIZERS, "word_bpe_49k.json")).count() == 0
    assert toxicity.fit([], []).score(pa.array(["x"])).shape == (1,)
    assert none.where(F.lit(True)).isEmpty()
