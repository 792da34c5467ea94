"""Tests for detecting, classifying and locating license notices. All notices are synthetic."""

import pytest

from martwright.llm.__main__ import main
from martwright.llm.license_templates import LicenseTemplate, standard_templates
from martwright.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, read_source_rows, collect_rows

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


@pytest.fixture
def licenses_of(documents):
    def scan(texts, **options):
        result = scan_licenses(documents(*enumerate(texts)), **options)
        return [
            licenses
            for _, licenses in sorted(collect_rows(result, "doc_id", "licenses"))
        ]

    return scan


def test_each_template_matches_only_its_own_license(licenses_of, prose):
    templates = standard_templates()
    notices = [template.wording for template in templates]
    commented = [
        " ".join([*prose(500), text.replace("\n", "\n# "), *prose(50)])
        for text in notices
    ]
    assert (
        licenses_of(notices + commented)
        == [[template.license] for template in templates] * 2
    )


def test_distinguishes_similar_notices(licenses_of):
    cases = {
        "Released under the MIT licence.": ["MIT"],
        "Distributed under the GNU General Public License v3.0": ["GPL-3.0"],
        "Licensed under the GNU Lesser General Public License, version 3": ["LGPL-3.0"],
        "Licensed under the MIT License. Images licensed under CC BY 4.0": [
            "CC-BY-4.0",
            "MIT",
        ],
        "ALL RIGHTS\nRESERVED": [ALL_RIGHTS_RESERVED],
        "Licensed under the Apache License, Version 1.1": [],
        "Licensed under the Acme License": [],
        "This file is not licensed under the MIT License.": [],
        "It was never released under the MIT License.": [],
        "Some rights reserved.": [],
        "No rights reserved.": [],
        "You need a driving license under the law.": [],
    }
    assert dict(zip(cases, licenses_of(cases))) == cases


def test_notice_reports_offsets_and_template_differences(documents):
    text = "Ünï😀 code. Licensed under the wonderful MIT License. More."
    [([notice],)] = collect_rows(scan_licenses(documents((None, text))), "notices")
    assert (
        text[notice["start"] : notice["end"]]
        == "Licensed under the wonderful MIT License"
    )
    assert notice["differences"] == ["-> wonderful"]
    assert notice["reduction"] > 0.4 and notice["agreement"] < 1


def test_handles_edge_case_texts_and_empty_input(licenses_of):
    texts = [*EDGE_CASE_TEXTS, "license " * 20_000, "All rights reserved.\n" * 5_000]
    assert licenses_of(texts) == [[]] * (len(texts) - 1) + [[ALL_RIGHTS_RESERVED]]
    assert licenses_of([]) == []


def test_custom_templates_require_matching_cue(licenses_of):
    beerware = [LicenseTemplate("Beerware", "you can buy me a beer in return")]
    actual = licenses_of(
        ["So you can buy me a beer in return."], templates=beerware, cues="beer"
    )
    assert actual == [["Beerware"]]
    with pytest.raises(ValueError):
        licenses_of([], templates=beerware)


def test_job_detects_licenses_in_corpus(spark, medium_data, tmp_path):
    main(
        [
            "declared_licenses",
            "--data",
            medium_data,
            "--output",
            f"{tmp_path}/found.parquet",
        ]
    )
    phrases = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        ALL_RIGHTS_RESERVED: "All rights reserved",
        "MIT": "under the MIT License",
    }
    assert dict(read_source_rows(tmp_path, "found", "doc_id", "licenses")) == {
        doc_id: [name for name, phrase in phrases.items() if phrase in text]
        for doc_id, text in read_source_rows(medium_data, "documents", "doc_id", "text")
    }
