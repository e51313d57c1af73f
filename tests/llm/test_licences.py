"""Tests for licence detection on synthetic notices with fictional holders and surrounding text."""

from __future__ import annotations

import random
import re
import textwrap

from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, create_df, generate_text, records
from tricorn.llm import queries
from tricorn.llm.licence_rules import (
    CATEGORIES,
    CUE_WORDS,
    EQUIVALENT_PHRASES,
    ADDITIONAL_LICENCE_PATTERNS,
    LEGAL_WORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)
from tricorn.llm.licences import MAX_NOTICE_GAP, scan_licences

# Abridged sentences from the BSD, MIT and ISC licences and the GNU notice.
COPYRIGHT_NOTICE = "Copyright (c) 1999 Example Works. All rights reserved."
BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:"
)
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice."
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice."
)
BSD_ADVERTISING_CLAUSE = (
    "All advertising materials mentioning features or use of this software must display the "
    "following acknowledgment: This product includes software developed by Example Works."
)
BSD_ENDORSEMENT_CLAUSE = (
    "3. Neither name may be used to endorse or promote products derived from this software "
    "without specific prior written permission."
)
WARRANTY_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this work. "
    "The above copyright notice and this permission notice shall be included in all copies. "
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
)
ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted"
)
GNU = (
    "This is free software; you can redistribute it and/or modify it under the terms of the GNU "
    "Lesser General Public License as published by the Free Software Foundation; either version "
    "2.1 of the License. It is distributed in the hope that it will be useful, but WITHOUT ANY "
    "WARRANTY."
)

# Headings and closing notices from two full licence texts, with synthetic bodies.
MOZILLA_TEXT = f"""    MOZILLA PUBLIC LICENSE
    Version 1.1

    ---------------

1. "License" means this document. {generate_text(1, 300)}.

``The contents of this file are subject to the Mozilla Public License
Version 1.1 (the "License"). The Original Code is ________. Portions created by ______ are
Copyright (C) ______. All Rights Reserved."""
LESSER_TEXT = f"""    GNU LESSER GENERAL PUBLIC LICENSE
    Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.

It incorporates version 3 of the GNU General Public License. {generate_text(2, 300)}."""

# Single-line statements mapped to their expected licence and category.
SINGLE_LINE_CASES = {
    "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "non-commercial"),
    "This work is licensed under the GNU General Public License, version 3.": (
        "GPL-3.0",
        "copyleft",
    ),
    "Licensed under the Apache License, Version 2.0.": ("Apache-2.0", "permissive"),
    "Released under the MIT License.": ("MIT", "permissive"),
    "All rights reserved.": ("LicenseRef-All-Rights-Reserved", "proprietary"),
}


def format_block_comment(*sentences):
    return textwrap.indent(textwrap.fill(" ".join(sentences), 40), " * ")


CASES = {
    **SINGLE_LINE_CASES,
    **dict.fromkeys(EDGE_CASE_TEXTS, ("", "none")),
    format_block_comment(
        COPYRIGHT_NOTICE,
        BSD_GRANT,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
        BSD_ENDORSEMENT_CLAUSE,
        WARRANTY_DISCLAIMER,
    ): ("BSD-3-Clause", "permissive"),
    format_block_comment(
        COPYRIGHT_NOTICE,
        BSD_GRANT,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
        WARRANTY_DISCLAIMER,
    ): ("BSD-2-Clause", "permissive"),
    format_block_comment(
        BSD_GRANT,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
        BSD_ADVERTISING_CLAUSE,
        BSD_ENDORSEMENT_CLAUSE,
        WARRANTY_DISCLAIMER,
    ): ("BSD-4-Clause", "permissive"),
    format_block_comment(
        BSD_GRANT, BSD_SOURCE_CLAUSE, BSD_BINARY_CLAUSE, 'It is provided "as is".'
    ): ("BSD-2-Clause", "permissive"),
    "Distributed\nunder Apache 2.0": ("Apache-2.0", "permissive"),
    " * Distributed\r\n * under Apache 2.0": ("Apache-2.0", "permissive"),
    "Subject to the terms of the MPL 2.0": ("MPL-2.0", "weak-copyleft"),
    "Lunch is provided. Prices are subject to change.": ("", "none"),
    format_block_comment(
        BSD_GRANT, BSD_BINARY_CLAUSE, BSD_SOURCE_CLAUSE, WARRANTY_DISCLAIMER
    ): ("", "unknown"),
    format_block_comment(
        BSD_GRANT,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
        "Ask for permission to sell it.",
        WARRANTY_DISCLAIMER,
    ): ("", "unknown"),
    f"© 2001 Example Works\n{format_block_comment(MIT)}": ("MIT", "permissive"),
    format_block_comment(GNU): ("LGPL-2.1", "weak-copyleft"),
    "// SPDX-License-Identifier: AGPL-3.0-only": ("AGPL-3.0", "copyleft"),
    "Subject to the terms of the Mozilla Public\nLicence, v. 2.0.": (
        "MPL-2.0",
        "weak-copyleft",
    ),
    "This is not licensed under the MIT License.": ("", "unknown"),
    "Released under mitigating circumstances.": ("", "unknown"),
    "Available under CC BY-SA 3.0! Code: licensed under MIT.": (
        "CC-BY-SA-3.0,MIT",
        "copyleft",
    ),
    f"{COPYRIGHT_NOTICE} Licensed under the MIT License.": ("MIT", "permissive"),
    f"Licensed under MIT\n{COPYRIGHT_NOTICE}": ("MIT", "permissive"),
    "All rights reserved. Use of this source code is governed by a BSD-style license.": (
        "LicenseRef-BSD-style",
        "permissive",
    ),
    f"{COPYRIGHT_NOTICE} {generate_text(0, 200)}. Its icons are released under the MIT License.": (
        "LicenseRef-All-Rights-Reserved,MIT",
        "proprietary",
    ),
    f"{COPYRIGHT_NOTICE}\nSPDX-License-Identifier:\n": (
        "LicenseRef-All-Rights-Reserved",
        "proprietary",
    ),
    f"/* SPDX-License-Identifier: MIT AND GPL-3.0-only */\n{COPYRIGHT_NOTICE}": (
        "MIT,GPL-3.0",
        "copyleft",
    ),
    "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": (
        "Apache-2.0,MIT",
        "permissive",
    ),
    "Released under the GPLv2 or the MIT License.": ("GPL-2.0,MIT", "permissive"),
    "Released under the MIT and GPL licenses.": ("MIT,GPL-1.0", "copyleft"),
    "Other software is covered by the GNU Lesser General Public License instead.": (
        "",
        "unknown",
    ),
    MOZILLA_TEXT: ("MPL-1.1", "weak-copyleft"),
    LESSER_TEXT: ("LGPL-3.0", "weak-copyleft"),
    "Admission is subject to MIT approval.": ("", "none"),
    "This pump is reliable, say licentious playwrights in the House of Commons.": (
        "",
        "none",
    ),
    f"{generate_text(0, 100_000)}\nRELEASED UNDER THE UNLICENSE": (
        "Unlicense",
        "public-domain",
    ),
    format_block_comment(
        "Licensed to Example Works under one or more contributor license agreements.",
        "Example Works licenses this file to You under the Apache License, Version 2.0.",
    ): ("Apache-2.0", "permissive"),
    f"{COPYRIGHT_NOTICE} The library is MIT-licensed.": ("MIT", "permissive"),
    "The library is not MIT licensed.": ("", "unknown"),
    "MIT licensed the patent to Example Works.": ("", "unknown"),
    "Licensed under version 3 of the GNU General Public License.": (
        "GPL-3.0",
        "copyleft",
    ),
    "Name: demo\nLicense: MIT\nAuthor: Example Works": ("MIT", "permissive"),
    '{\n  "license": "GPL-3.0",\n  "name": "demo"\n}': ("GPL-3.0", "copyleft"),
    "/**\n * @license BSD-3-Clause\n * demo\n */": ("BSD-3-Clause", "permissive"),
    "Classifier: License :: OSI Approved :: ISC License": ("ISC", "permissive"),
    "License: class B, with trailer": ("", "unknown"),
    "Photo: https://creativecommons.org/licenses/by-nc/2.5/": (
        "CC-BY-NC-2.5",
        "non-commercial",
    ),
    "See https://creativecommons.org/publicdomain/zero/1.0/": (
        "CC0-1.0",
        "public-domain",
    ),
    "Available under a Creative Commons Attribution-NoDerivs License.": (
        "LicenseRef-CC-BY-ND",
        "no-derivatives",
    ),
    MIT.replace("copies.", "copies. The Software shall be used for Good, not Evil."): (
        "JSON",
        "unknown",
    ),
    f"{MIT} The License does not grant to you the right to Sell the Software.": (
        "MIT,LicenseRef-Commons-Clause",
        "non-commercial",
    ),
    f"{ISC}. {WARRANTY_DISCLAIMER}": ("0BSD", "permissive"),
    f"{ISC}, provided that this notice appears in all copies. {WARRANTY_DISCLAIMER}": (
        "ISC",
        "permissive",
    ),
    "This is free and unencumbered software released into the public domain.": (
        "Unlicense",
        "public-domain",
    ),
    "The code is placed in the public domain.": (
        "LicenseRef-Public-Domain",
        "public-domain",
    ),
    "Unauthorized copying is strictly prohibited.": (
        "LicenseRef-No-Copying",
        "proprietary",
    ),
    "Smoking is prohibited, said the evil twin.": ("", "none"),
}


def test_licence_scan_finds_only_declared_licences(spark, data_root):
    data_dir = data_root / "sf0.01"
    result_df = queries.licence_scan(spark, str(data_dir))
    actual = {
        row["doc_id"]: (row["licences"], row["category"]) for row in records(result_df)
    }
    assert actual == {
        doc_id: next(
            (SINGLE_LINE_CASES[line] for line in SINGLE_LINE_CASES if line in text),
            ("", "none"),
        )
        for doc_id, text in support.read_table_rows(
            data_dir, "documents", "doc_id", "text"
        )
    }
    assert "Exchange" not in support.get_executed_plan(result_df)


def test_classifies_notices_and_edge_case_rows(spark):
    rows = [(None, text) for text in CASES] * 2
    actual = records(
        scan_licences(
            support.with_conflicting_columns(create_df(spark, rows), "category")
        )
    )
    assert len(actual) == len(rows) and support.preserves_conflicting_columns(actual)
    for row in actual:
        assert (",".join(row["licences"]), row["category"]) == CASES[row["text"]], row[
            "text"
        ]
    assert not records(scan_licences(create_df(spark, [])))


def reference_notices(text):
    """Return the sentence IDs of each notice in ``text``. SPDX tags are not supported."""
    notices, gap = [[]], 0
    field_pattern = re.compile(r"[\W_]*(@licen[cs]e |licen[cs]e[\"']? *[:=])")
    lines = (text or "").lower().split("\n")
    delimited_text = "\n".join(
        f". {line}. " if field_pattern.match(line) else line for line in lines
    )
    for sentence in re.split(r"(?<!\bv)\.\s|[!?]\s|\n(?:[^\w\n]|_)*\n", delimited_text):
        canonical_spelling = re.sub(r"©|\(c\)", " copyright ", sentence).replace(
            "licenc", "licens"
        )
        normalised, ids = " ".join(re.findall(r"[^\W_]+", canonical_spelling)), []
        for pattern, replacement in EQUIVALENT_PHRASES.items():
            normalised = re.sub(pattern, replacement.replace("$", "\\"), normalised)
        for patterns in (SENTENCE_PATTERNS, ADDITIONAL_LICENCE_PATTERNS):
            if patterns is SENTENCE_PATTERNS or any(
                name.startswith("under-") for name in ids
            ):
                matches = (
                    (re.search(rf"\b(?:{patterns[name]})\b", normalised), name)
                    for name in patterns
                )
                ids += [
                    name
                    for _, name in sorted((m.start(), name) for m, name in matches if m)
                ]
        single_spaced = " ".join(sentence.split())
        if not ids and any(
            re.search(rf"(?<![^\W_]){re.escape(w)}", single_spaced) for w in LEGAL_WORDS
        ):
            ids = ["unknown"]
        if ids and gap >= MAX_NOTICE_GAP:
            notices.append([])
        notices[-1] += ids
        gap = 0 if ids else gap + len(sentence)
    return notices


def plain_licences(ids):
    """Return the licences of one notice. Each matched sequence of IDs is replaced by its rule."""
    for rule in RULES:
        if rule.yields and any(isinstance(item, LicenceRule) for item in ids):
            continue
        for start in range(len(ids)):
            end = start
            for token in rule.sentences.split():
                if ids[end : end + 1] == [token.rstrip("?")]:
                    end += 1
                elif not token.endswith("?"):
                    break
            else:
                ids = [*ids[:start], rule, *ids[end:]]
    matches = (
        item
        for item in ids
        if isinstance(item, LicenceRule) or item in ADDITIONAL_LICENCE_PATTERNS
    )
    return [
        re.sub("^(AND|OR)-|-or-later$", "", getattr(item, "licence", item))
        for item in matches
    ]


def test_random_notices_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        text for text in CASES if text and len(text) < 3000 and "SPDX" not in text
    ]
    fragments += [
        COPYRIGHT_NOTICE,
        BSD_GRANT,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
        WARRANTY_DISCLAIMER,
        generate_text(3, 20),
        generate_text(4, 200),
    ] * 3
    texts = [
        rng.choice(" \n").join(rng.choices(fragments, k=rng.randrange(7)))
        for _ in range(300)
    ]
    for row in records(scan_licences(create_df(spark, enumerate(texts)))):
        notices = reference_notices(row["text"])
        assert row["sentence_ids"] == sum(notices, []), row["text"]
        assert row["licences"] == list(
            dict.fromkeys(sum(map(plain_licences, notices), []))
        )


def test_spdx_parsing_handles_precedence_parentheses_and_exceptions(spark):
    cases = {
        "mit  or(gpl-2.0+)": ("MIT OR (GPL-2.0+)", "permissive"),
        "GPL-2.0-only WITH Classpath-exception-2.0": (None, "weak-copyleft"),
        "GPL-2.0-or-later WITH house-exception AND Zlib": (None, "copyleft"),
        "Apache-2.0 WITH LLVM-exception": (None, "permissive"),
        "MIT AND licenseref-house": (None, "unknown"),
        "licenseref-house OR 0BSD": (None, "permissive"),
        "MIT BUSL-1.1": (None, "proprietary"),
        "(" * 2000 + "MIT" + ")" * 2000: (None, "permissive"),
    }
    malformed = [
        "MIT OR",
        "OR MIT",
        "(MIT",
        "MIT)",
        "()",
        "MIT WITH",
        "(MIT) WITH LLVM-exception",
    ]
    cases |= dict.fromkeys([*malformed, "MIT WITH OR ISC"], (None, "unknown"))
    rng = random.Random(0)
    licence_by_category = {rule.category: rule.licence for rule in RULES[::-1]}

    def generate_expression(depth):
        """Return a random SPDX expression and the index of its category in ``CATEGORIES``."""
        if not depth:
            category = rng.choice(sorted(licence_by_category))
            return licence_by_category[category], CATEGORIES.index(category)
        sizes = rng.choices([1, 2, 3], k=rng.randint(1, 3))
        clauses = [
            [generate_expression(rng.randrange(depth)) for _ in range(size)]
            for size in sizes
        ]
        text = " OR ".join(
            " AND ".join(text for text, _ in clause) for clause in clauses
        )
        return f"({text})", min(max(rank for _, rank in clause) for clause in clauses)

    cases |= {
        text[1:-1]: (None, CATEGORIES[rank])
        for text, rank in map(generate_expression, [3] * 200)
    }
    rows = [(tag, f"<!-- SPDX-License-Identifier: {tag}-->\nand more") for tag in cases]
    for row in records(
        scan_licences(create_df(spark, rows, "tag string, text string"))
    ):
        normalised_tag, category = cases[row["tag"]]
        assert (row["expression"], row["category"]) == (
            normalised_tag or row["tag"],
            category,
        )


def test_custom_rules_apply_in_order(spark):
    sentence_patterns = {"use": "house terms allow use", "pay": "house terms ask a fee"}
    rules = [
        LicenceRule("Paid", "proprietary", "use pay"),
        LicenceRule("Free", "permissive", "use"),
    ]
    grant = "House terms allow use."
    docs_df = create_df(spark, [(1, f"{grant} House terms ask a fee."), (2, grant)])
    result_df = scan_licences(docs_df, sentence_patterns, rules, ["terms"]).select(
        "doc_id", "licences"
    )
    assert support.collect_sorted_rows(result_df) == [(1, ["Paid"]), (2, ["Free"])]


def test_rules_reference_only_known_sentences_and_categories():
    for rule in RULES:
        assert rule.category in CATEGORIES
        assert {token.rstrip("?") for token in rule.sentences.split()} <= set(
            SENTENCE_PATTERNS
        )


def expand_pattern(pattern):
    """Return every variant of ``pattern`` by expanding its alternations and optional groups."""
    group = re.search(r"\(\?:([^()]*)\)(\??)", pattern)
    if not group:
        return {pattern}
    choices = group[1].split("|") + [""] * len(group[2])
    prefix = pattern[: group.start()]
    suffix = pattern[group.end() :]
    return set().union(
        *(expand_pattern(prefix + choice + suffix) for choice in choices)
    )


def test_all_sentence_variants_pass_keyword_prefilter():
    for pattern in SENTENCE_PATTERNS.values():
        for variant in expand_pattern(re.sub(r"\(\?<?![^()]*\)", "", pattern)):
            assert any(word in variant for word in LEGAL_WORDS + CUE_WORDS), variant
