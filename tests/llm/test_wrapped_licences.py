"""Licence texts as they stand in files: wrapped, in comments, with list marks."""

import textwrap

import pytest

from ordersync.llm.licences import scan_licences

MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE.",
]
APACHE = [
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "    http://www.apache.org/licenses/LICENSE-2.0",
]
GPL = [
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
]
BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "{} Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "{} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "{} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
]


@pytest.mark.parametrize("width, mark", [(70, ""), (80, "# "), (76, " * "), (30, "// ")])
def test_wrapped_licences_are_found_whole(spark, width, mark):
    texts = {"MIT": MIT, "Apache-2.0": APACHE, "GPL-3.0-or-later": GPL, "BSD-3-Clause": [x.format("(1)") for x in BSD]}
    lines = lambda paragraphs: "\n\n".join(textwrap.fill(p, width, break_long_words=False, break_on_hyphens=False) for p in ["Copyright (c) 2020 A. Name", *paragraphs])
    rows = [(name, textwrap.indent(lines(p), mark, lambda _: True)) for name, p in texts.items()]
    got = scan_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r["doc_id"], r["licence"], len(r["matched"])) for r in got) == [
        ("Apache-2.0", "Apache-2.0", 3), ("BSD-3-Clause", "BSD-3-Clause", 4), ("GPL-3.0-or-later", "GPL-3.0-or-later", 2), ("MIT", "MIT", 3),
    ]


def test_own_sentences_need_no_licence_word(spark):
    docs = spark.createDataFrame([(1, "Free for\nall uses.")], "doc_id long, text string")
    assert scan_licences(docs, {"free": "free for all uses"}, (("Free", ("free",)),)).count() == 1


def test_short_notices(spark):
    texts = {
        "MIT": ["// SPDX-License-Identifier: MIT\nint main();", "This project is licensed under the MIT License - see the LICENSE file for details."],
        "GPL-2.0-only": ["# SPDX-License-Identifier: GPL-2.0-only"],
        "GPL-2.0-or-later": [GPL[0].replace("version 3", "version 2")],
        "MPL-2.0": ["/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed"],
        "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    }
    rows = [(name, text) for name, found in texts.items() for text in found]
    got = scan_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r["doc_id"], r["licence"]) for r in got) == sorted((name, name) for name, _ in rows)
