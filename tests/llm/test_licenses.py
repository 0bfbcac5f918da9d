import pytest

from tablewright.llm.license_notices import (
    LICENSE_CLAUSES,
    generate_labelled_paragraphs,
)
from tablewright.llm.licenses import (
    fit_license_model,
    load_notice_examples,
    scan_licenses,
)
from tests.llm.corpora import DOC_SCHEMA, LONG_TEXT, generate_text
from tests.support import assert_rows, get_physical_plan

# Synthetic sentences, none of which appear in the training paragraphs.
HELD_OUT_EXAMPLES = {
    "Our code comes with the MIT licence, so do as you like.": "mit",
    "You may use this tool according to the Apache License 2.0": "apache",
    "Everything here falls under the GNU General Public License, version 3 or newer.": "gpl",
    "# under the terms of the GNU Lesser General\n# Public License as published by the FSF": "lgpl",
    "Photo by A. Person, licensed under CC BY-NC 2.5.": "cc-by-nc",
    "Photo by A. Person, licensed under CC BY 2.5.": "cc-by",
    "Articles are shared under Creative Commons Attribution-ShareAlike terms.": "cc-by-sa",
    "© 1999 Some Publisher. ALL RIGHTS RESERVED.": "proprietary",
    "Copyright 2009 Someone. All rights reserved. Distributed under a BSD-style license.": "bsd",
    "Licensed under the Frobnicate License, Version 2.0.": "unknown",
    "Ich gehe mit dem Hund und mit der Katze.": "unknown",
    "The general public needs a license to fish here.": "unknown",
    "The Apache people reserved their rights to all the land.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(load_notice_examples(spark))


def test_classifies_held_out_examples_and_hard_negatives(table, model):
    scanned = scan_licenses(table(enumerate(HELD_OUT_EXAMPLES), DOC_SCHEMA), model)
    assert dict(scanned.select("text", "license").collect()) == HELD_OUT_EXAMPLES


def test_probabilities_are_calibrated_on_held_out_examples(table, model):
    held_out = set(generate_labelled_paragraphs(seed=7)) - set(
        generate_labelled_paragraphs()
    )
    scanned = scan_licenses(
        table(held_out, "text string, family string"), model
    ).collect()
    predictions = [(row.notices[0], row.family) for row in scanned if row.notices]
    precision = sum(notice.family == family for notice, family in predictions) / len(
        predictions
    )
    assert sum(notice.probability for notice, _ in predictions) / len(
        predictions
    ) == pytest.approx(precision, abs=0.03)
    assert sum(row.license == row.family for row in scanned) > 0.9 * len(scanned)


def test_prediction_requires_template_confirmation(table, model):
    docs = table(
        [
            (
                1,
                f"{generate_text(1, 24)}\nReleased under the MIT License.\n\nLicense: GNU GPL",
            )
        ],
        DOC_SCHEMA,
    )
    (row,) = scan_licenses(
        docs, model, {"gpl": ["GNU GPL"], "mit": ["the MIT License of some other kind"]}
    ).collect()
    notices = [
        (notice.paragraph, notice.family, notice.similarity, notice.confirmed)
        for notice in row.notices
    ]
    assert notices == [(2, "mit", 1 / 3, False), (3, "gpl", 1.0, True)]
    assert (row.license, row.licenses) == ("gpl", ["gpl"])


def test_first_license_is_primary_and_its_copyright_header_is_not_proprietary(
    table, model
):
    # The copyright holder and the documents are synthetic.
    copyright_notice = "Copyright 2011 Someone.\nAll rights reserved."
    grant = LICENSE_CLAUSES["bsd"][0]
    expected = [
        (f"{copyright_notice}\n{copyright_notice}\n\n{grant}", "bsd", ["bsd"]),
        (
            f"{copyright_notice}\n{generate_text(1, 60)}\n\n{grant}",
            "proprietary",
            ["bsd", "proprietary"],
        ),
        (f"{grant}\n\n{copyright_notice}", "bsd", ["bsd", "proprietary"]),
        (
            f"{copyright_notice}\n\n{grant}\n\n{copyright_notice}",
            "bsd",
            ["bsd", "proprietary"],
        ),
        (
            f"GNU GENERAL PUBLIC LICENSE\n\n{LICENSE_CLAUSES['lgpl'][0]}",
            "gpl",
            ["gpl", "lgpl"],
        ),
    ]
    docs = table(enumerate(text for text, *_ in expected), DOC_SCHEMA)
    assert_rows(
        scan_licenses(docs, model).select("text", "license", "licenses"), expected
    )


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(odd_docs, model):
    docs = odd_docs.replace(LONG_TEXT, f"{LONG_TEXT} All rights reserved.", ["text"])
    expected = docs.selectExpr("*", "if(doc_id = 6, 'proprietary', 'unknown')")
    assert_rows(scan_licenses(docs, model).drop("notices", "licenses"), expected)


def test_scan_plan_has_no_python_udf_or_shuffle(spark, model):
    plan = get_physical_plan(
        scan_licenses(spark.range(9).selectExpr("string(id) AS text"), model)
    )
    assert not any(operator in plan for operator in ("Python", "Exchange", "from_json"))


def test_handles_empty_inputs(table, model):
    assert scan_licenses(table([], DOC_SCHEMA), model).collect() == []
    untrained_model = fit_license_model(
        table([(None, "mit"), ("text", None)], "text string, family string")
    )
    assert (
        scan_licenses(table([(1, "MIT License")], DOC_SCHEMA), untrained_model)
        .first()
        .license
        == "unknown"
    )
