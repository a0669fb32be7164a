"""Text operators on small tables made up for these tests, against plain Python versions."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkelt.llm import edit_fingerprints, link_counts, packing, pseudonyms, toxicity
from sparkelt.llm.components import components
from sparkelt.llm.conversations import build_conversations
from sparkelt.llm.exact_duplicates import drop_duplicates, duplicate_groups
from sparkelt.llm.licences import FAMILIES, scan_licences, train_licences
from sparkelt.llm.near_duplicates import near_duplicates

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
VOCABULARY = "alpha beta gamma delta rain stone river cloud light paper seven green door house sea wind".split()


def prose(seed, words=60):
    pick = random.Random(seed)
    return " ".join(pick.choice(VOCABULARY) + str(pick.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base = [prose(i) for i in range(30)]
    near = [text.replace(" ", " ", 1) + " one two" for text in base[:10]]
    rows = [*base, *near, *base[:3], base[0].upper(), None, "", "", "one", "One", "x" * 50_000, "a\n\n b  c"]
    return spark.createDataFrame([(i, text, "note") for i, text in enumerate(rows)] + [(None, base[5], None), (3, base[3], "note")],
                                 "doc_id bigint, text string, size string").repartition(3)


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_groups_equal_a_plain_grouping(docs):
    rows = docs.collect()
    groups = {}
    for row in rows:
        groups.setdefault(lowered(row.text), []).append(-1 if row.doc_id is None else row.doc_id)
    found = duplicate_groups(docs).collect()
    assert len(found) == len(rows)
    by_hash = {hashlib.sha256(text.encode()).hexdigest(): ids for text, ids in groups.items()}
    for row in found:
        ids = by_hash[row.text_sha256]
        assert (row.keep_id if row.keep_id is not None else -1, row.group_size) == (max(ids), len(ids))
    assert sum(row.kept for row in found) == len(groups)
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_near_duplicates_equal_brute_force(docs):
    rows = docs.collect()

    def shingles(text):
        words = lowered(text).split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else {("", text or "")}
    sets = {row.text or "": shingles(row.text) for row in rows}
    found = {row.doc_id: row for row in near_duplicates(docs).where("doc_id is not null").collect()}
    by_id = {row.doc_id: row.text or "" for row in rows if row.doc_id is not None}
    for a in by_id:
        for b in by_id:
            if a < b:
                one, two = sets[by_id[a]], sets[by_id[b]]
                alike = len(one & two) / len(one | two) >= 0.8
                assert (found[a].class_id == found[b].class_id) == alike, (by_id[a][:50], by_id[b][:50])
    for a, text in by_id.items():
        one = sets[text]
        others = [two for other, two in sets.items() if other != text]
        assert found[a].links == sum(len(one & two) / len(one | two) >= 0.8 for two in others), text[:50]


def test_links_of_a_class_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(link_counts, "_BLOCK", 40_000)
    base = prose(7, 120).split()
    texts = [" ".join([f"new{i}" if at in (i, i + 3) else word for at, word in enumerate(base)]) for i in range(100)]
    texts += [text.upper() for text in texts[:9]] + [" ".join(base)]
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in (text.lower().split() for text in texts)]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert len({row.class_id for row in found}) == 1
    for row in found:
        one = sets[row.doc_id]
        assert row.links == sum(len(one & two) / len(one | two) >= 0.8 for two in sets) - 1


def test_shared_shingles_in_several_parts(monkeypatch):
    monkeypatch.setattr(link_counts, "_COLUMNS", 7)
    pick = np.random.default_rng(1)
    sets = [np.unique(pick.integers(0, 90, n)).astype(np.uint64) for n in (1, 5, 40, 80, 200, 30)]
    found = link_counts.shared_shingles(sets[:4], sets[3:])
    assert found.tolist() == [[len(set(a.tolist()) & set(b.tolist())) for b in sets[3:]] for a in sets[:4]]


def test_five_texts_that_are_all_alike_have_four_links_each(spark):
    base = prose(8, 100)
    docs = spark.createDataFrame([(i, f"{base} end{i}") for i in range(5)] + [(5, f"{base} end0")], "doc_id bigint, text string")
    assert [row.links for row in near_duplicates(docs).collect()] == [4] * 6
    assert "links" not in near_duplicates(docs, count_links=False).columns


def test_large_group_of_near_copies_is_one_class(spark):
    base = prose(99, 200).split()
    texts = [" ".join([*base[:i], f"new{i}", *base[i + 1:]]) for i in range(150)] + [prose(i, 200) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sizes = near_duplicates(docs, bucket=16).groupBy("class_id").count().select("count").collect()
    assert sorted(row[0] for row in sizes) == [1] * 20 + [150]


def test_operators_take_empty_tables(docs, spark):
    none = docs.where("false")
    assert near_duplicates(none).count() == duplicate_groups(none).count() == edit_fingerprints.edit_report(none).count() == 0
    assert pseudonyms.pseudonymise(none, "key").count() == 0


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (52, 51), (60, 60)], "a bigint, b bigint")
    found = {row.id: row.root for row in components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 51: 50, 52: 50, 60: 60}


def test_packing_gives_the_tokenizer_ids_in_powers_of_two(docs):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    got = {}
    for row in packing.pack(texts, path, 2, 64).orderBy("doc_id", "start").collect():
        assert row.length & (row.length - 1) == 0 and row.length <= 64 and row.offset == 0
        got.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
    for row in texts.collect():
        assert got[row.doc_id] == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]


def test_encoder_equals_the_tokenizer_on_odd_texts():
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = packing._Encoder(file.read())
    texts = ["", " a \t b\n\nc\x1f d", "é ́x a", "<|endoftext|> x", "İI ΣΑΣ Σ", "it's 'TWAS.", "a.. b., c. ", "日本 12.5, x²."]
    tokenizer = Tokenizer.from_file(path)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_pseudonyms_keep_format_and_links(spark):
    # made-up personal data
    text = "call +1 (658) 555-4270 or ann.b7@mail.example, card 4524132264652876, ip 10.0.3.255, born 1999-02-28; 2024-13-45 1234567890123456"
    rows = [(1, text), (2, f"again 4524132264652876. {text}"), (3, None), (4, ""), (5, "version 3.")]
    found = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id int, text string"), "key", found="n").collect()}
    new = found[1].text
    assert found[1].n == 5 and found[2].text.endswith(new) and found[3].text is None and found[5].text == "version 3."
    assert new.endswith("2024-13-45 1234567890123456") and "4524132264652876" not in new and "ann.b7@" not in new
    card = found[2].text.split("again ")[1][:16]
    assert card in new
    digits = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(card))]
    assert sum(d - 9 if d > 9 else d for d in digits) % 10 == 0


def test_pseudonyms_cover_international_formats(spark):
    # made-up personal data and secrets
    values = ["+44 20 7946 0958", "+44 (0)20 7946 0958", "+33 1 23 45 67 89", "01 23 45 67 89", "+15551234567", "(555) 123-4567",
              "+49 30 1234567", "28.02.1999", "28/02/1999", "02/28/1999", "1999-02-28", "3.4.1985", "DE89 3704 0044 0532 0130 00",
              "GB29NWBK60161331926819", "BE68 5390 0754 7034", 'TOKEN = "9233A8BC77"', "Password=Xy12abc", "31.02.1999", "DE88 3704 0044 0532 0130 00"]
    docs = spark.createDataFrame([(i, f"see {value} BANK") for i, value in enumerate(values)], "doc_id int, text string")
    new = {values[r.doc_id]: r.text[4:-5] for r in pseudonyms.pseudonymise(docs, "key").collect()}
    assert [value for value in values if new[value] == value] == values[-2:]
    shape = lambda value: "".join("0" if c.isdigit() else c for c in value)
    assert all(shape(new[value]) == shape(value) for value in values[:11])
    digits = lambda value: "".join(c for c in new[value] if c.isdigit())
    assert digits(values[0])[2:] == digits(values[1])[3:] and digits(values[2])[2:] == digits(values[3])[1:] and digits(values[4])[1:] == digits(values[5])
    year, month, day = new["1999-02-28"].split("-")
    assert [new[value] for value in values[7:10]] == [f"{day}.{month}.{year}", f"{day}/{month}/{year}", f"{month}/{day}/{year}"]
    for value in values[12:15]:
        account = new[value].replace(" ", "")
        assert account[:2] == value[:2] and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_date_pseudonyms_are_a_permutation(spark):
    days = spark.range(65744).select(F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("day"))
    new = days.select(pseudonyms.pseudonym(F.col("day"), F.lit("key")).alias("new"))
    assert new.join(days, new["new"] == days["day"]).distinct().count() == 65744


def test_feistel_is_a_permutation(spark):
    pairs = spark.range(70).select(F.struct((F.col("id") / 10).cast("long").alias("l"), (F.col("id") % 10).alias("r")).alias("p"))
    new = pairs.select(pseudonyms.feistel(F.col("p.l"), F.col("p.r"), F.lit(7), F.lit(10), F.lit("key"), "t").alias("q"))
    assert sorted((r.q.l, r.q.r) for r in new.collect()) == [(a, b) for a in range(7) for b in range(10)]


def test_toxicity_finds_held_out_texts(spark):
    # invented words stand for abuse
    pick = random.Random(5)
    rows = []
    for i in range(600):
        words, toxic = prose(1000 + i).split(), int(i % 3 == 0)
        for _ in range(3 * toxic):
            words.insert(pick.randrange(len(words)), pick.choice(["grobnik", "fulzard", "grobnikest"]))
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train_toxicity(table, table.where("doc_id < 400").select("doc_id", "toxic"))
    right = table.where("doc_id >= 400").select(((toxicity.toxicity_score(F.col("text"), model) >= 0.5).cast("int") == F.col("toxic")).alias("ok"))
    assert right.where("ok").count() >= 195
    assert toxicity.train_toxicity(table, table.where("false").select("doc_id", "toxic")).threshold > 16


def test_edit_report_pairs_neighbours(docs):
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).orderBy(F.desc("doc_id")).collect()
    found = {row.doc_id: row for row in edit_fingerprints.edit_report(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()}
    for row, after in zip(rows, [*rows[1:], rows[0]]):
        text, other = row.text or "", after.text or ""
        new = text[:len(text) - len(text) // 3] + other[:len(text) // 3]
        assert found[row.doc_id].edited_sha256 == hashlib.sha256(new.encode()).hexdigest() and found[row.doc_id].n_chars == len(text)
    assert np.mean([row.near_edited for row in found.values()]) > np.mean([row.near_next for row in found.values()])


def test_licences(spark):
    rows = [(i, prose(i) + ("\nReleased under the MIT License.\n" if i % 4 == 0 else "\n") + prose(i + 500)) for i in range(80)]
    docs = spark.createDataFrame([*rows, (None, None), (99, "")], "doc_id int, text string")
    found = scan_licences(docs, train_licences(docs, variants=10)).collect()
    assert {row.doc_id for row in found if row.confirmed} == {i for i in range(0, 80, 4)}
    assert all(row.family == "mit" and row.paragraph == 1 for row in found if row.confirmed)


def test_licence_model_learns_from_every_paragraph(spark):
    docs = spark.createDataFrame([(i, prose(i) + ".\n" + prose(i + 500)) for i in range(150)], "doc_id int, text string")
    model = train_licences(docs, ordinary=50, variants=2)
    assert model.classifier.summary.predictions.where(F.col("label") == len(FAMILIES)).count() == 300


def test_licence_texts_that_are_not_templates(spark):
    # usual headers as they stand in source files, wrapped and commented
    texts = {
        "lgpl": "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; version 2.1.",
        "agpl": "# You can redistribute this server and/or modify\n# it under the terms of the GNU Affero General Public License, version 3.",
        "gpl": "// It may be redistributed and modified under the terms of the\n// GNU General Public License, version 2 or later.",
        "isc": " * Permission to use, copy, modify, and distribute this software for any\n * purpose with or without fee is hereby granted, provided that the above\n * copyright notice appears in all copies.",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining\na copy of this software and associated files (the \"Software\"), to deal in\nthe Software without restriction.",
        "public domain": "This software was released into the public domain; anyone is free to copy, modify, publish or use it.",
        "apache": "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License."}
    ordinary = [(i, prose(i, 300).replace(" ", ".\n", 3)) for i in range(100)]
    docs = spark.createDataFrame(ordinary + [(1000 + i, f"{prose(i)}.\n{text}\n") for i, text in enumerate(texts.values())], "doc_id int, text string")
    model = train_licences(spark.createDataFrame(ordinary, "doc_id int, text string"), variants=20)
    found = {row.doc_id - 1000: row for row in scan_licences(docs, model).collect()}
    assert {at: found[at].family if at in found else None for at in range(len(texts))} == dict(enumerate(texts))
    assert all(row.paragraph == 1 for row in found.values()) and min(found) >= 0


def test_conversations_follow_quotes(spark):
    # invented mails
    rows = [(1, 10, "a", "Shall we meet on Monday?\nBring the plan."), (1, 20, "b", "Monday is fine.\n> Shall we meet on Monday?"),
            (1, 30, "a", "On Tuesday b wrote:\n> Monday is fine.\n> > Shall we meet on Monday?\nGood."), (1, 40, "c", "Other matter"),
            (1, 50, "b", None), (2, 60, "d", "> Monday is fine.\nWho said that?"), (1, 20, "b", "Monday is fine.\n> Shall we meet on Monday?")]
    found = build_conversations(spark.createDataFrame(rows, "mailbox int, sent bigint, role string, text string"))
    assert sorted((r.sent, r.conversation, r.position, r.reply_to, r.text) for r in found.collect()) == [
        (10, 10, 0, None, "Shall we meet on Monday?\nBring the plan."), (20, 10, 1, 10, "Monday is fine."), (30, 10, 2, 20, "Good."),
        (40, 40, 0, None, "Other matter"), (50, 50, 0, None, ""), (60, 60, 0, None, "Who said that?")]


def test_conversations_keep_every_different_message(spark):
    # invented mails
    rows = [(1, 10, "a", "Is the gate open?"), (1, 10, "b", "Who has the key?"), (1, 10, "b", "Who has the key?"), (1, 10, "b", "Lunch?"),
            (1, 20, "c", "I have it.\n> Who has the key?"), (1, None, "a", "No date"), (1, None, "a", "No date either"), (None, 5, "a", "No mailbox"),
            (None, 6, "b", "Nor here\n> No mailbox")]
    found = build_conversations(spark.createDataFrame(rows, "mailbox int, sent bigint, role string, text string")).collect()
    assert sorted(r.text for r in found) == sorted({text.split("\n")[0] for *_, text in rows})
    by_text = {r.text: r for r in found}
    assert by_text["I have it."].replied_message == by_text["I have it."].first_message == by_text["Who has the key?"].message
    assert len({r.first_message for r in found}) == len(found) - 1


def test_replies_find_the_message_they_quote(spark):
    # invented mails
    rows = [(10, "Hello all,\nthe report is late."), (20, "Hello all,\nlunch is at noon."), (30, "Good to know.\n> Hello all,\n> lunch is at noon."),
            (40, "Why?\n> Hello all,\n> the report is late.\n> Sent from my phone"), (50, "Hello all,\nthe report is late."),
            (60, "Again?\n> Hello all,\n> the report is late."), (70, "\n> Again?\n> > Hello all,\n> > the report is late."),
            (80, "No text came.\n> > Again?"), (90, "Lost one.\n> This was never here.\n> > Good to know."),
            (100, "Yes?"), (101, "Yes?\n> Lost one."), (110, "Seen.\n> Yes?\n> > Lost one."), (120, "Fine.\n> Yes?")]
    docs = spark.createDataFrame([(1, sent, "a", text) for sent, text in rows], "mailbox int, sent bigint, role string, text string")
    wanted = {10: None, 20: None, 30: 20, 40: 10, 50: None, 60: 50, 70: 60, 80: 70, 90: 30, 100: None, 101: 90, 110: 101, 120: 101}
    for common in (100, 1):
        assert {r.sent: r.reply_to for r in build_conversations(docs, common).collect()} == wanted
