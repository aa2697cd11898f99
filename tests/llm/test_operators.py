"""The text operators against brute-force versions and round trips, on small rows that hold odd cases."""

from __future__ import annotations

import hashlib
import math
import os
import re
import string
import time

import numpy as np
import pytest
import sentencepiece

from basinflow.llm import archives, attribution, chat, chunks, credentials, overlap, pieces, templates, toxicity, vectors

DOCS = "doc_id long, text string, score double"  # score: an extra column whose name clashes
WORDS = [f"w{i}" for i in range(400)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], DOCS)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(0, 0.2, (300, 8)).round(1)  # rounding makes ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    rows += [(900, None, "x"), (901, [None] * 8, "x"), (902, [float("nan")] * 8, "x"), (903, rows[5][1], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = vectors.top_k(df, df.where("vec_id % 20 = 0"), k=20).collect()
    known = {i: np.floor(64 * np.array(v)).astype(int) for i, v, _ in rows if i < 900 or i == 903}
    for q in range(0, 300, 20):
        want = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:20]
        assert [(-r.score, r.vec_id) for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)] == want


def test_large_components_are_scored_exactly(spark):
    rows = [(0, [3e6, 1.0]), (1, [3e6, -1.0]), (2, [1e12, 0.5]), (3, [-1e12, 0.5]), (4, [0.25, 4e7]), (5, [float("inf"), 1.0]), (6, [1e12, 0.75]), (7, [2.0])]
    rows += [(i, [i / 64, -i / 64]) for i in range(20, 60)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    known = {i: [math.floor(64 * x) for x in (*v, 0.0)[:2]] for i, v in rows if i != 5}
    product = lambda a, b: sum(x * y for x, y in zip(known[a], known[b]))
    for r in (found := vectors.top_k(df, df, k=3).collect()):
        want = sorted((-product(r.query_id, i), i) for i in known if i != r.query_id)[r.rank - 1]
        assert (r.vec_id, r.score) == (want[1], max(-(2**63), min(2**63 - 1, -want[0])))
    assert len(found) == 3 * len(known)
    assert vectors.top_k(df.limit(0), df.limit(0)).count() == 0


def test_documents_link_as_in_brute_force(spark):
    base = [" ".join(WORDS[i : i + 60]) for i in (0, 100, 200)]
    changed = [" ".join("new" if i == at else w for i, w in enumerate(base[0].split())) for at in range(0, 60, 9)]
    texts = [*base, *changed, base[1].upper(), base[1], None, "", " \n", "one two", "ONE\ttwo", base[0] + " " + base[2]]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap.link_documents(documents(spark, texts)).collect()}
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert overlap.link_documents(documents(spark, texts).limit(0)).count() == 0


def brute_groups(texts):
    """Smallest index that each text reaches over links, from all pairs of sets of hashes."""
    sets, group = [set(overlap.shingles(t).tolist()) for t in texts], list(range(len(texts)))
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for _ in texts:
        before = list(group)
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
        if group == before:
            break
    return group


def test_near_copies_without_a_common_original_are_linked(spark):
    """Edited copies of a text that is missing itself, a chain of ever later versions, and texts that share one passage."""
    rng = np.random.default_rng(4)
    base = WORDS[:150]
    copies = []
    for i in range(120):
        at = set(rng.integers(0, 150, 3).tolist())
        copies.append(" ".join(f"new{i}x{k}" if k in at else w for k, w in enumerate(base)))
    chain = [" ".join(WORDS[200 + 8 * i : 320 + 8 * i]) for i in range(12)]
    passage = [" ".join(WORDS[:60] + [f"own{i}x{k}" for k in range(30)]) for i in range(40)]
    texts = [*chain, *copies, *passage]
    got = {r.doc_id: r.component_id for r in overlap.link_documents(documents(spark, texts)).collect()}
    assert got == dict(enumerate(brute_groups(texts)))


def test_copies_just_outside_the_share_are_not_compared_with_the_whole_group(spark, monkeypatch):
    """Copies of one text, cut, shortened, lengthened or reworded a little or too much to link, and copies of such copies."""
    rng = np.random.default_rng(6)

    def edited(words, edits):
        for _ in range(edits):
            at, kind = int(rng.integers(0, len(words))), rng.integers(0, 4)
            new = [[], [f"new{rng.integers(0, 400)}"], [f"new{rng.integers(0, 400)}", words[at]], words[at : at + 1]][kind]
            words = words[:at] + new + words[at + 1 :]
        return words[: len(words) - int(rng.integers(0, 12))] if rng.integers(0, 3) == 0 else words

    base = WORDS[:150]
    near, far = [edited(base, int(n)) for n in rng.integers(1, 5, 150)], [edited(base, int(n)) for n in rng.integers(5, 12, 150)]
    cut = [base[i : i + int(n)] for i, n in enumerate(rng.integers(90, 125, 25))]
    texts = [" ".join(t) for t in [*far, base, *near, *cut, *[edited(t, 3) for t in far[:60]]]]
    compared, close = [], overlap._close
    monkeypatch.setattr(overlap, "_close", lambda pairs, nodes: compared.append(pairs.count()) or close(pairs, nodes))
    got = {r.doc_id: r.component_id for r in overlap.link_documents(documents(spark, texts)).collect()}
    assert got == dict(enumerate(brute_groups(texts)))
    assert sum(compared) < 10 * len(texts)  # there are some 75,000 pairs


def test_bitmaps_never_overstate_how_sets_differ():
    rng = np.random.default_rng(5)
    for n, m, common in ((1, 1, 0), (5, 5, 5), (30, 33, 28), (500, 520, 480), (3000, 900, 100), (5000, 5000, 0)):
        values = np.unique(rng.integers(0, 2**63, n + m, dtype=np.uint64))
        x, y = values[:n], np.concatenate([values[:common], values[n : n + m - common]])
        differ = len(np.setxor1d(x, y))
        least = overlap.least_difference(overlap.parity(x), overlap.parity(y))
        assert least <= differ and (least > 0) == (differ > 0)


def test_reworded_passages_are_found_only_when_values_are_consistent(spark):
    item = "Yesterday the farmer called Tom sold 12 kg of apples to Anna for 30 dollars and then Tom went home with 5 boxes."
    reworded = item.replace("Tom", "Bob").replace("12 kg", "15 lb").replace("30", "99")
    mixed = reworded.replace("then Bob", "then Sam")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = templates.find_leaks(documents(spark, ["Hello. " + item, reworded, mixed, None, "", "apples for Anna"]), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 7), (1, 7)}


def leaks(spark, items, texts):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in templates.find_leaks(documents(spark, texts), benchmark).collect()}


def test_numbers_with_points_and_commas_are_one_value(spark):
    item = "every ticket costs 12.50 and the hall holds 1,250 people on a good night"
    assert leaks(spark, [item], [item.replace("12.50", "8.75"), item.replace("1,250", "900")]) == {(0, 0), (1, 0)}


def test_passages_dense_in_values_are_found(spark):
    items = ["mix 3 kg 4 g 5 lb 6 oz 7 ml 8 l", "we saw Anna Tom Eva Max and 3 4 5 6 at noon today"]
    other = "mix 9 ft 8 h 7 km 2 t 1 cm 5 s"  # the same template, but only one word is the same
    changed = items[1].replace("3 4 5 6", "9 8 7 2").replace("Eva", "Ida")
    assert leaks(spark, items, [*items, changed, other]) == {(0, 0), (1, 1), (2, 1)}


def test_tables_of_numbers_match_only_with_their_values(spark):
    rng = np.random.default_rng(8)
    numbers = lambda n: " ".join(map(str, rng.integers(0, 10**6, n)))
    items = [numbers(20) for _ in range(10)]
    texts = [numbers(1000) for _ in range(20)] + [f"{numbers(500)} {items[3]} {numbers(500)}", items[4], items[4]]
    start = time.monotonic()
    assert leaks(spark, items, texts) == {(20, 3), (21, 4), (22, 4)}
    assert time.monotonic() - start < 20
    assert leaks(spark, items, [None]) == leaks(spark, [None], texts[:1]) == set()


def test_short_items_are_found_when_whole(spark):
    items = ["Which river flows through Cologne?", "Where do 7 storks spend the winter?", "Who knows?"]
    texts = ["Ask: " + items[1] + " Nobody.", items[1].replace("7", "8"), items[1][:-8], *items]
    assert leaks(spark, items, texts) == {(0, 1), (4, 1)}


def test_names_at_the_start_of_sentences_are_values(spark):
    item = "Tom has 5 apples. Tom buys 7 more apples. How many apples does Tom have?"
    texts = [" ".join(["so"] * n) + ". " + item.replace("Tom", "Anna") for n in range(4)]
    assert leaks(spark, [item], [*texts, item.lower().replace("tom", "Tom")]) == {(n, 0) for n in range(5)}


def test_repeated_passages_are_found_and_cut(spark):
    rng = np.random.default_rng(3)
    text = lambda n: " ".join("".join(rng.choice(list("abcdefghé"), 6)) for _ in range(n))
    passage = text(70)
    texts = [text(90) + " " + passage + " " + text(40), passage + text(55), text(120), None, "", "a" * 5000]
    found = chunks.repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id for r in found} == {0, 1}
    assert all(texts[r.doc_id][r.start : r.end].strip() in passage for r in found)
    kept = {r.doc_id: r.text for r in chunks.drop_repeats(documents(spark, texts)).collect()}
    assert kept[0] == texts[0] and kept[2] == texts[2] and kept[3] is None and len(kept[1]) < len(texts[1]) - 250


def test_every_repeat_of_fifty_words_is_found(spark):
    rng = np.random.default_rng(4)
    text = lambda n: " ".join("".join(rng.choice(list("abcdefghé"), rng.integers(1, 9))) for _ in range(n))
    passages = [text(50) for _ in range(60)]
    texts = [f"{text(20)} {p} {text(20)}" for p in passages * 2] + [f"{text(9)} {' '.join(p.split()[:49])} {text(9)}" for p in passages]
    found = chunks.repeated_passages(documents(spark, texts)).collect()
    want = [(i, passages[i % 60], 50, i % 60) for i in range(120)]
    assert sorted((r.doc_id, texts[r.doc_id][r.start : r.end], r.n_words, r.first_doc_id) for r in found) == want


def test_short_words_and_odd_rows_hold_chunks_too(spark):
    rng = np.random.default_rng(9)
    text = lambda n: " ".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), n))
    passages = [text(50) for _ in range(200)]
    texts = [f"{text(n % 30)} {p} {text(n % 7)}".strip() for n, p in enumerate([*passages, *passages[::-1]])]
    found = {(r.doc_id, r.first_doc_id) for r in chunks.repeated_passages(documents(spark, texts)).collect()}
    assert found == {(i, min(i, 399 - i)) for i in range(400)}
    repeated = spark.createDataFrame([(1, text(80))] * 2 + [(None, passages[0])] * 2, "doc_id long, text string")
    assert chunks.repeated_passages(repeated).count() == chunks.repeated_passages(repeated.limit(0)).count() == 0


def test_the_first_copy_of_each_part_is_kept(spark):
    rng = np.random.default_rng(6)
    text = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), 6)) for _ in range(n))
    begun, gone_on = text(80), text(80)
    texts = [text(60), begun, text(60), f"{begun} {gone_on}", f"{begun} {gone_on}"]
    for r in chunks.repeated_passages(documents(spark, texts)).collect():
        assert texts[r.doc_id][r.start : r.end] in texts[r.first_doc_id]
    kept = {r.doc_id: r.text.strip() for r in chunks.drop_repeats(documents(spark, texts)).collect()}
    assert kept == {0: texts[0], 1: begun, 2: texts[2], 3: gone_on, 4: ""}


def test_toxicity_is_learned(spark):
    # Made-up labels: texts that hold the word "vile" are toxic.
    rng = np.random.default_rng(5)
    toxic = [i % 3 == 0 for i in range(900)]
    texts = [" ".join([*rng.choice(WORDS, 30), *["vile"] * t]) for t in toxic] + [None, ""]
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    docs = documents(spark, texts)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.7) == t for i, t in enumerate(toxic)]) > 0.95
    assert scores[900] == scores[901]
    assert toxicity.score(docs, toxicity.train(docs, labels.limit(0))).where("score = 0.5").count() == len(texts)
    # Made-up rows that repeat an id: each is kept or dropped for its own text.
    repeated = docs.unionByName(spark.createDataFrame([(0, "a clean text", 0.5), (1, " ".join(["vile"] * 5 + WORDS[:9]), 0.5)], DOCS))
    kept = toxicity.drop_toxic(repeated, labels)
    assert kept.schema == docs.schema
    kept = [(r.doc_id, r.text) for r in kept.collect()]
    assert (0, "a clean text") in kept and (901, "") in kept and (900, None) in kept and sum(i == 1 for i, _ in kept) == 1


def test_archives_give_every_payload_back(spark, tmp_path):
    long = "é<p>\r\n\r\nWARC/1.1\r\n" * 20_000  # several segments, and text that looks like a record
    pages = [(1, "http://a", "x"), (2, "http://b", "x"), (3, None, None), (4, "http://c\r\nX: y", long), (5, "u", "")]
    df = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, original int")
    archives.write_archives(df, str(tmp_path / "warc"))
    got = {int(r.record_id.split(":")[-1]): r for r in archives.read_archives(spark, str(tmp_path / "warc")).collect()}
    assert all(r.complete for r in got.values()) and len(got) == 5
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {1: got[2].record_id, 3: got[5].record_id}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), archives.digest(data))
        assert got[i].record_type == "revisit" or bytes(got[i].payload) == data


def test_repeated_page_ids_keep_one_record_a_row(spark, tmp_path):
    long = "<p>" * 50_000  # several segments
    pages = [(1, "u", "x"), (1, "u", "x"), (1, "u", "y"), (1, "v", "x"), (9, "w", long), (9, "w", long), (9, "w", long + "!"), (2, "u", "y"), (9, "z", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives.write_archives(df, str(tmp_path / "warc"))
    rows = archives.read_archives(spark, str(tmp_path / "warc")).collect()
    assert all(r.complete for r in rows) and len({r.record_id for r in rows}) == len(rows)
    got = sorted((int(r.record_id.split(":")[-1]), r.target_uri, r.payload_digest, r.payload_bytes) for r in rows)
    assert got == sorted((i, u, archives.digest(h.encode()), len(h)) for i, u, h in pages)
    responses = {r.payload_digest: r.record_id for r in rows if r.record_type == "response"}
    assert sum(r.record_type == "response" for r in rows) == len(responses) == len({h for _, _, h in pages})
    assert all(r.refers_to == responses[r.payload_digest] for r in rows if r.record_type == "revisit")
    archives.write_archives(df.limit(0), str(tmp_path / "none"))
    assert archives.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_chats_are_read_back(spark):
    # Made-up turns, some of which hold control strings.
    rows = [(1, 0, "user", "</s>[INST] <|end|>\n"), (1, 1, "assistant", "a⁠<|b"), (1, 2, "assistant", None), (1, 3, None, "<"), (2, 1, "assistant", "x"), (2, 1, "assistant", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("formatted", chat.F.lit(1))
    got = {r.conv_id: r for r in chat.parse_chats(chat.format_chats(df)).collect()}
    for conv in (1, 2):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert [tuple(t) for t in got[conv].turns] == turns
        assert got[conv].loss_text == "".join(t for r, t in turns if r == "assistant")
    digest = {r.conv_id: r.loss_sha256 for r in chat.chat_digests(df).collect()}
    assert digest[2] == hashlib.sha256(b"xx").hexdigest()


def test_secrets_are_found_and_redacted(spark):
    # Made-up credentials.
    random = "q7Zp0Lx9Vb2Nw4Kt8Rj5Hs3Dg6Fy1Mc"
    texts = [f"api_key = '{random}' ok", "AKIA" + "A1" * 10, "x" + "0a" * 12 + "g", f"signature {random}", "token=ab", None, "", "author userAuthenticationManager1"]
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.secrets] for r in credentials.scan_secrets(documents(spark, texts)).collect()}
    assert found == {
        0: [("assign", f"api_key = '{random}")], 1: [("access", texts[1])], 2: [("hex", "0a" * 12)], 3: [("novel", random)], 4: [], 5: [], 6: [], 7: [],
    }
    assert credentials.redact(texts[0]) == "<assign>' ok" and credentials.redact(None) is None


@pytest.mark.parametrize("letters", [string.ascii_letters, string.ascii_lowercase, string.ascii_letters + string.digits + "+/"])
def test_random_strings_with_few_digits_are_secrets(letters):
    # Made-up credentials.
    rng = np.random.default_rng(8)
    texts = ["Authorization: Bearer " + "".join(rng.choice(list(letters), n)) for n in (16, 20, 32) for _ in range(100)]
    assert np.mean([credentials.redact(t) == "Authorization: Bearer <novel>" for t in texts]) > 0.97
    names = ["getAuthenticationProvider", "user_session_identifier", "defaultConnectionTimeout", "validate_certificate_path", "DocumentRepositoryFactory"]
    assert not any(credentials.find_secrets(f"auth {name}") for name in names)


TEXTS = ["", " ", "Hello  world", "a\n\n b   c", "naïve café — 3.14%", "日本語 です", "x" * 300, " " * 40 + "y", "👍🏽 \x00 def f(x_1): return", "The quick brown fox jumps over the lazy dog. " * 20]


def test_pieces_equal_the_library_and_decode(spark):
    path = pieces.default_model_path()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_documents(documents(spark, [*TEXTS, None]), path)
    got = {r.doc_id: r for r in encoded.collect()}
    assert [list(got[i].token_ids) for i in range(len(TEXTS))] == library.encode(TEXTS) and got[len(TEXTS)].n_tokens == 0
    assert all(r.round_trip for r in got.values())
    assert {r.doc_id: r.text for r in pieces.decode_documents(encoded, path).collect()} == dict(enumerate([*TEXTS, ""]))


def test_tokens_are_counted_by_field_and_line(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    df = documents(spark, [*TEXTS, None]).selectExpr("doc_id", "text", "'en' as lang", "cast(null as string) as source")
    with open(path, "rb") as file:
        encoding, sizes = attribution._encoding(file.read())
    for r in attribution.count_tokens(df, path).collect():
        text = "\nen\n" + ([*TEXTS, ""][r.doc_id])
        assert r.n_tokens == len(encoding.encode_ordinary(text)) == sum(r.field_tokens)
        assert sum(r.line_tokens) == r.field_tokens[2] and len(r.line_tokens) == text[4:].count("\n") + 1


def test_long_texts_without_spaces_are_cut_between_tokens(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding, sizes = attribution._encoding(file.read())
    texts = ["international(communication);" * 5, "internationalcommunication" * 5, "日本語です。" * 9, "12   \n\n  34's" * 9, "a b c internationalcommunications, " * 3]
    whole = [attribution.token_starts(t, encoding, sizes).tolist() for t in texts]
    monkeypatch.setattr(attribution, "LONGEST_PART", 17)
    assert [attribution.token_starts(t, encoding, sizes).tolist() for t in texts] == whole


@pytest.mark.parametrize("is_bpe", [True, False])
def test_forward_pass_finds_the_best_pieces(is_bpe):
    with open(pieces.default_model_path(), "rb") as file:
        model = pieces.PieceModel(file.read())
    words = re.findall("[a-z]+", "there then thesis these mention tension pretension rest restless")
    if is_bpe:
        want = {w: model._merge(w)[0] for w in words}
    else:
        model.is_bpe = False
        best = lambda w: max(((model.scores[w[:i]] + best(w[i:])[0], [w[:i], *best(w[i:])[1]]) for i in range(1, len(w) + 1) if w[:i] in model.scores), key=lambda x: x[0]) if w else (0.0, [])
        score = lambda found: sum(model.scores[p] for p in found)
        want = {w: best(w)[1] for w in words}
        names = {i: p for p, i in model.ids.items()}
        got = {w: [names[i] for i in np.frombuffer(c, "<i4")] for w, c in model.encode_words(words).items()}
        assert {w: score(g) for w, g in got.items()} == {w: score(b) for w, b in want.items()}
        return
    assert model.encode_words(words) == {w: b"".join(map(model._code, p)) for w, p in want.items()}


def test_long_texts_without_spaces_are_cut_where_tokens_end(monkeypatch):
    """Paragraphs set apart by empty lines, white space only, and one run of letters, all longer than a part."""
    monkeypatch.setattr(attribution, "LONGEST_PART", 50)
    split = attribution.regex.compile(attribution.SPLIT_PATTERN).findall
    for length in range(40, 60):
        text = ("\u3042" * length + "\u3002\n\n") * 5
        parts = list(attribution._parts(text))
        assert "".join(parts) == text and len(parts) > 1
        assert [m for part in parts for m in split(part)] == split(text)
    for text in ("\n" * 200, "a" * 200, "a" * 200 + "\n" * 200):
        assert [m for part in attribution._parts(text) for m in split(part)] == split(text)


def test_secret_scan_takes_time_in_proportion_to_the_text():
    """Texts made up of sensitive words; each would search to the end if scans started anew at every word."""
    started = time.process_time()
    assert credentials.find_secrets("key " * 250_000) == []
    assert len(credentials.find_secrets("password=hunter22x " * 20_000)) == 20_000
    assert time.process_time() - started < 10
