import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from cyclewatch.llm.license_texts import PROPRIETARY, standard_templates
from cyclewatch.llm.licenses import LICENSE_KEYWORD_PATTERN, scan_licenses
from tests.llm.corpora import (
    collect_by_id,
    uses_python_workers,
    table,
    with_conflicting_columns,
)

FILES_SCHEMA = "doc_id long, repository string, path string, text string"
MIT = "Released under the MIT License."
GPL = "This work is licensed under the GNU General Public License, version 3."


def get_longest_template(license_id):
    return max(
        (text for spdx_id, text in standard_templates() if spdx_id == license_id),
        key=len,
    )


def collect_license_scan(spark, rows, *columns, **options):
    return collect_by_id(
        scan_licenses(table(spark, rows, FILES_SCHEMA), **options).select(
            "doc_id", *columns
        )
    )


def test_each_template_matches_its_own_license(spark):
    templates = standard_templates()
    assert all(
        re.search(LICENSE_KEYWORD_PATTERN, text.lower()) for _, text in templates
    )
    rows = [(n, "r", "file", text) for n, (_, text) in enumerate(templates)]
    assert collect_license_scan(spark, rows, "license", "similarity") == {
        n: (name, 1) for n, (name, _) in enumerate(templates)
    }


def test_cosine_similarity_matches_tfidf_reference(spark):
    templates = [
        ("A", "licensed for any use, any time"),
        ("B", "licensed for private use"),
        ("B", "private licence"),
    ]
    text = "Licensed for any any private purpose"

    def count_terms(text):
        words = re.findall(r"\w+", text.lower().replace("licence", "license"))
        return Counter([*words, *pairwise(words)])

    def vectorize(text):
        doc_freq = {
            term: len({name for name, t in templates if term in count_terms(t)}) or 1
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * (math.log(3 / (1 + doc_freq[term])) + 1)
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine, name = max(
        (sum(w * vectorize(t).get(term, 0) for term, w in vectorize(text).items()), n)
        for n, t in templates
    )
    actual = collect_license_scan(
        spark,
        [(1, "r", "a", text)],
        "license",
        "similarity",
        templates=templates,
        min_similarity=0.1,
    )
    assert actual == {1: (name, pytest.approx(cosine))}


def test_detects_license_notices_anywhere_in_file(spark):
    # The copyright holders and the code are fictional.
    copyright_line = "Copyright (c) 2031 Example Widgets. All rights reserved."
    code = "total = add(total, step)\n" * 40_000
    expected = {
        textwrap.indent(
            f"{copyright_line}\n{get_longest_template('Apache-2.0')}\n", "# "
        )
        + code: "Apache-2.0",
        f"/*\n{textwrap.indent(get_longest_template('GPL-2.0'), ' * ')}\n */\n{code}": "GPL-2.0",
        f"{copyright_line}\n\n{get_longest_template('BSD-3-Clause')}": "BSD-3-Clause",
        f"{code}Licenced under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        f"{copyright_line} {MIT}": "MIT",
        f"// SPDX-License-Identifier: LGPL-2.1\n{code}": "LGPL-2.1",
        copyright_line: PROPRIETARY,
        "She was released under the condition that she renew her driving license.": None,
        "Licensed under the Example Widgets Agreement.": None,
    }
    rows = [(n, "r", f"{n}.c", text) for n, text in enumerate(expected)]
    assert collect_license_scan(spark, rows, "license") == {
        n: (name,) for n, name in enumerate(expected.values())
    }


def test_license_file_prefers_primary_license_over_bundled_or_related_licenses(spark):
    # The copyright holders are fictional.
    copyright_line = "Copyright (c) 2031 Example Widgets"
    other_copyright = "Copyright 2030 Example Gears"
    bsd = re.sub(
        r" (?=\d\. |THIS SOFTWARE IS)", "\n\n", get_longest_template("BSD-3-Clause")
    )
    gpl = get_longest_template("GPL-2.0").replace(
        " This program is distributed", "\n\nThis program is distributed"
    )
    terms = "\n\n".join(f"Clause {n} of the terms." for n in range(500))
    expected = {
        f"{copyright_line}\n\n{bsd}\n{other_copyright}\n\n{get_longest_template('MIT')}\n\n{terms}": "BSD-3-Clause",
        f"Apache License\nVersion 2.0, January 2004\n\n{terms}\n--------\n{bsd}": "Apache-2.0",
        f"GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\n{terms}\n\n{gpl}": "GPL-2.0",
        f"GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\n{other_copyright}\n\n{terms}\n\n{gpl}": "LGPL-2.0",
    }
    rows = [(n, f"r{n}", "LICENSE", text) for n, text in enumerate(expected)]
    assert collect_license_scan(spark, rows, "license") == {
        n: (name,) for n, name in enumerate(expected.values())
    }


def test_files_inherit_from_nearest_ancestor_license_file(spark):
    cases = [
        (
            "r",
            "LICENSE",
            get_longest_template("MIT").replace(". ", ".\n\n"),
            ("MIT", 0, "license_file"),
        ),
        ("r", "main.c", "code", ("MIT", 0, "inherited")),
        ("r", "/a//b/./c/deep.c", None, ("MIT", 0, "inherited")),
        ("r", "lib/COPYING.txt", GPL, ("GPL-3.0", 3, "license_file")),
        ("r", "lib/LICENSE-MIT", MIT, ("MIT", 4, "license_file")),
        ("r", "lib/x/y.c", "", ("GPL-3.0", 3, "inherited")),
        ("r", "lib/x/own.c", MIT, ("MIT", 6, "header")),
        ("r", "library/license.py", "code", ("MIT", 0, "inherited")),
        ("r", "vendor/licence.md", "Ask us first.", ("NOASSERTION", 8, "license_file")),
        ("r", "vendor/z.c", "code", ("NOASSERTION", 8, "inherited")),
        ("other", "lib/y.c", "code", (None, None, "none")),
        (None, "main.c", "code", (None, None, "none")),
        ("r", None, "code", (None, None, "none")),
        (None, None, GPL, ("GPL-3.0", 13, "header")),
    ]
    rows = [(n, *case[:3]) for n, case in enumerate(cases)]
    assert collect_license_scan(spark, rows, "license", "license_doc_id", "origin") == {
        n: case[3] for n, case in enumerate(cases)
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "r", "LICENSE", MIT),
        (1, "r", "LICENSE", MIT),
        (1, "r", "a", GPL),
        (None, "r", "", None),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(table(spark, rows, FILES_SCHEMA))
    )
    assert Counter(result_df.select("doc_id", "license").collect()) == {
        (1, "MIT"): 2,
        (1, "GPL-3.0"): 1,
        (None, "MIT"): 1,
    }
    assert not uses_python_workers(result_df)
    assert collect_license_scan(spark, []) == {}
