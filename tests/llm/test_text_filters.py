import random

from chartlake.llm import decontaminate, licenses, linededup


def test_alignment_keeps_order():
    assert linededup.align(list("abcdefg"), list("xbcyefgz")) == [(1, 1), (2, 2), (4, 4), (5, 5), (6, 6)]
    assert linededup.align(list("aab"), list("ba")) == [(2, 0)]


def test_later_document_loses_the_shared_passage(docs):
    a, b = " ".join(["first"] * 30), " ".join(["second"] * 30)
    rows = linededup.drop_repeated_passages(docs([
        (1, f"{a}\n\n{b}\nshort"), (2, f"own\n{a}\n\n{b}\nend\n"), (None, b), (3, None), (4, "short\nown")])).collect()
    found = {r.doc_id: (r.text, r.removed_lines, r.removed_words) for r in rows}
    assert found == {1: (f"{a}\n\n{b}\nshort", 0, 0), 2: ("own\n\nend\n", 2, 60), None: ("", 1, 30), 3: (None, 0, 0),
                     4: ("short\nown", 0, 0)}


def test_repeated_and_reordered_passages_are_deleted(docs):
    a, b = (" ".join([w] * 20) + "\n" + " ".join([w + "s"] * 20) for w in ("first", "second"))
    rows = linededup.drop_repeated_passages(docs([
        (1, f"one\n{a}\ntwo\n{a}\nthree\n{b}"), (2, f"four\n{a}\nfive"), (3, f"six\n{b}\nseven\n{a}\neight\n{b}\nnine")])).collect()
    assert {r.doc_id: r.text for r in rows} == {1: f"one\n{a}\ntwo\n{a}\nthree\n{b}", 2: "four\nfive", 3: "six\nseven\neight\nnine"}


def test_all_common_blocks_are_found():
    draw = random.Random(5)
    for _ in range(300):
        a, b = (draw.choices("abcd", k=draw.randint(0, 14)) for _ in range(2))
        words = [ord(line) - 96 for line in b]
        blocks = {k for i in range(len(b)) for j in range(i + 1, len(b) + 1) if sum(words[i:j]) >= 7
                  and any(a[s:s + j - i] == b[i:j] for s in range(len(a))) for k in range(i, j)}
        assert linededup.common_blocks(a, b, words, 7) == sorted(blocks)


def test_equals_comparing_all_documents(docs):
    draw = random.Random(9)
    lines = [" ".join([c] * n) for c, n in zip("abcdefgh", (1, 2, 3, 5, 8, 12, 26, 30), strict=True)]
    texts = [[draw.choice(lines) for _ in range(draw.randint(0, 12))] for _ in range(60)]
    for _ in range(60):
        at, source = draw.randint(0, 5), draw.choice(texts)
        texts.append([draw.choice(lines)] + source[at:at + draw.randint(1, 6)] + [draw.choice(lines)])
    kept = {}
    for n, text in enumerate(texts):
        gone = set()
        for i in range(len(text)):
            for j in range(i + 1, len(text) + 1):
                long = sum(len(line.split()) for line in text[i:j]) >= linededup.MIN_BLOCK_WORDS
                if long and any(e[k:k + j - i] == text[i:j] for e in texts[:n] for k in range(len(e))):
                    gone.update(range(i, j))
        kept[n] = [line for i, line in enumerate(text) if i not in gone]
    # White space around lines makes no difference.
    rows = [(n, "\r\n".join(("\t" if n % 2 else " ") + line for line in text)) for n, text in enumerate(texts)]
    found = linededup.drop_repeated_passages(docs(rows)).collect()
    assert {r.doc_id: [line.strip() for line in r.text.split("\n") if line.strip()] for r in found} == kept


def test_padded_lines_have_few_words(docs):
    row = "a" + " " * 40 + "b"
    assert {r.text for r in linededup.drop_repeated_passages(docs([(1, row), (2, row)])).collect()} == {row}


def test_reparameterised_questions_are_found(spark, docs):
    # Made-up questions.
    benchmark = spark.createDataFrame([
        (1, "If Tom has 12 apples and gives Mary 5 apples how many of the 12 apples does Tom still have today"),
        (2, "What is it?"), (3, ""), (4, None)], "item_id long, text string")
    same = "If Ann has 30 apples and gives Bob 7 apples how many of the {} apples does Ann still have today"
    found = decontaminate.contaminated(docs([
        (1, "Before. " + same.format(30) + " after"), (2, same.format(31)), (3, "what is, it"), (4, None), (5, "")]), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (3, 2)}


def test_short_items_do_not_flag_ordinary_text(spark, docs):
    # Made-up questions.
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "How old is Tom?"), (3, "Name the capital city of France")], "item_id long, text string")
    found = decontaminate.contaminated(docs([
        (1, "yes we can"), (2, "he asked how old is Anna"), (3, "and how old is Tom"), (4, "YES!"), (5, "How old is Tom"),
        (6, "now name the capital city of France please"), (7, "now name the capital city of Spain please")]), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(4, 1), (5, 2), (6, 3)}


def test_a_part_is_found_wherever_it_stands(spark, docs):
    item = [f"word{chr(97 + i)}" for i in range(20)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    rows = [(100 * n + before, " ".join(["so"] * before + item[3:3 + n] + ["then"])) for n in (13, 14) for before in range(9)]
    found = decontaminate.contaminated(docs(rows), benchmark)
    assert sorted(r.doc_id for r in found.collect()) == [1400 + before for before in range(9)]


def test_leaks_equal_comparing_all_windows(spark, docs):
    draw = random.Random(3)
    vocabulary = ["aa", "bb", "cc"]
    shared = draw.choices(vocabulary, k=12)
    items = [draw.choices(vocabulary, k=draw.randint(5, 6)) + shared[:draw.randint(0, 12)] + draw.choices(vocabulary, k=draw.randint(0, 9))
             for _ in range(30)]
    texts = [draw.choices(vocabulary, k=draw.randint(0, 9)) + item[draw.randint(0, 6):] + shared + draw.choices(vocabulary, k=draw.randint(0, 9))
             for item in items for _ in range(3)]
    windows = lambda words, n: [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            n = decontaminate.WINDOW if len(item) >= decontaminate.PARTIAL else len(item)
            held = set(windows(text, n))
            share = sum(w in held for w in windows(item, n)) / len(windows(item, n))
            if share >= decontaminate.COVERAGE:
                expected[d, i] = share
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontaminate.contaminated(docs([(d, " ".join(text)) for d, text in enumerate(texts)]), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.coverage for r in found} == expected and len(found) == len(expected) > 90


def test_each_occurrence_of_a_question_is_judged_by_itself(spark, docs):
    # Made-up questions.
    apples = "If {0} has {1} apples and gives {2} {3} apples how many of the {1} apples does {0} still have today"
    baskets = ("put {} red apples into the big basket near the door and then put {} red apples into the big basket near the "
               "{}window before you count all of them")
    benchmark = spark.createDataFrame([(1, apples.format("Tom", 12, "Mary", 5)), (2, baskets.format(3, 8, ""))], "item_id long, text string")
    found = decontaminate.contaminated(docs([
        (1, apples.format("Ann", 30, "Bob", 7) + ". " + apples.format("Eve", 41, "Jim", 9)),
        (2, apples.format("Tom", 12, "Mary", 5) + ". Later on they say that he has 77 apples and gives Mary 6 apples how many of the 3"),
        (3, baskets.format(3, 8, "")), (4, baskets.format(4, 9, "old ")),
        (5, apples.format("Ann", 30, "Bob", 7).replace("of the 30", "of the 31"))]), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 1), (3, 2), (4, 2)}


def test_items_of_placeholders_are_found_verbatim(spark, docs):
    # Made-up questions.
    names = "the guests were Anna Berg, Carl Dahl, Eva Falk, Gustav Holm, Ida Jansson, Karl Lund, Maria Nilsson, Olof Palm"
    benchmark = spark.createDataFrame([(1, "What is 12 + 34 + 56?"), (2, names), (3, "Add 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15")],
                                      "item_id long, text string")
    found = decontaminate.contaminated(docs([
        (1, "They ask What is 12 + 34 + 56? Then they go on"), (2, "What is 12 + 34 + 57?"), (3, f"It is said that {names}."),
        (4, "the guests were Bo Ek, Per Ros, Siv Al, Ulf Ny, Tor Sten, Ylva Berg, Nils Dal, Rut Lind"),
        (5, "So. Add 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 again")]), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (3, 2), (5, 3)}


def test_license_notices(docs):
    found = licenses.find_licenses(docs([
        (1, "x y All rights reserved."), (2, "licensed under the apache license version 2.0 and more words"),
        (3, "the rights of all are reserved for a day"), (4, None)])).collect()
    assert {(r.doc_id, r.license, r.first_word) for r in found} == {(1, "All-Rights-Reserved", 2), (2, "Apache-2.0", 0)}


def test_many_notices_in_one_text(docs):
    found = licenses.find_licenses(docs([(1, "x y All rights reserved. " * 20_000)])).collect()
    assert [r.first_word for r in found] == list(range(2, 100_000, 5))


def test_licenses_of_one_family_are_told_apart(docs):
    gnu = ("x This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free "
           "Software Foundation; either version {} of the License, or (at your option) any later version. y")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met:\n* Redistributions of source code must retain the above copyright notice, this list of conditions and the "
           "following disclaimer.\n* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
           "the following disclaimer in the documentation and/or other materials provided with the distribution.\n")
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES"
    third = ("* Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived from "
             "this software without specific prior written permission.\n")
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    texts = {
        "GPL-2.0": gnu.format("program", "General Public License", "2"), "GPL-3.0": gnu.format("program", "General Public License", "3"),
        "AGPL-3.0": gnu.format("program", "Affero General Public License", "3"),
        "LGPL-2.1": gnu.format("library", "Lesser General Public License", "2.1"),
        "LGPL-3.0": gnu.format("program", "Lesser General Public License", "3"),
        "BSD-2-Clause": bsd + end, "BSD-3-Clause": bsd + third + end, "0BSD": isc + ".",
        "ISC": isc + ", provided that the above copyright notice and this permission notice appear in all copies.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "BSL-1.0": "Distributed under the Boost Software License, Version 1.0. (See accompanying file)"}
    found = licenses.find_licenses(docs(list(enumerate(texts.values())))).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(texts))


def test_odd_rows(spark, docs, odd):
    none = docs([])
    benchmark = spark.createDataFrame([(1, None)], "item_id long, text string")
    assert linededup.drop_repeated_passages(odd).count() == odd.count()
    assert linededup.drop_repeated_passages(none).count() == 0
    assert decontaminate.contaminated(odd, benchmark).count() == 0
    assert decontaminate.contaminated(none, benchmark.limit(0)).count() == 0
    assert licenses.find_licenses(odd).count() == licenses.find_licenses(none).count() == 0
