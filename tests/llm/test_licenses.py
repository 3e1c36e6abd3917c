"""Licence notices: every exact place, and inexact ones with their errors."""

from geodensity.llm.licenses import find_licenses

from .corpora import ODD_TEXTS, documents


def test_common_licences_and_wordings(spark):
    wanted = {
        "The MIT License (MIT)": "mit",
        "Apache License 2.0": "apache-2",
        "GNU General Public License, version 2": "gpl-2",
        "GPLv3": "gpl-3",
        "GNU Lesser General Public License version 2.1": "lgpl-2.1",
        "GNU Affero General Public Licence version 3": "agpl-3",
        "BSD 3-Clause License": "bsd-3",
        "Mozilla Public License, v. 2.0": "mpl-2",
        "ISC License": "isc",
        "CC BY-SA 4.0": "cc-by-sa",
    }
    rows = {r["row"]["text"]: [m["label"] for m in r["matches"]] for r in find_licenses(documents(spark, list(wanted))).collect()}
    assert rows == {text: [label] for text, label in wanted.items()}


def test_exact_and_inexact_places(spark):
    texts = [
        "Under the MIT-License, under the\nmit license. sunder the mit license",
        "released undr the mit licence here",
        "cc by nc cc by nc; cc by ncs",
        "Apache License, Version 2 but not Apache Licence Version 1",
        "under the myth of licenses",
        *ODD_TEXTS,
    ]
    rows = {r["row"]["doc_id"]: r for r in find_licenses(documents(spark, texts)).collect()}
    found = [[(m["label"], m["first_word"], m["errors"]) for m in rows[i]["matches"]] for i in range(len(texts))]
    assert found[0][:2] == [("mit", 0, 0), ("mit", 4, 0)]
    assert found[1] == [("mit", 1, 2)]
    assert found[2] == [("cc-by-nc", 0, 0), ("cc-by-nc", 3, 0)]
    assert found[3] == [("apache-2", 0, 0)]
    assert not any(found[4:])
    assert [rows[i]["n_words"] for i in (0, 5, 6)] == [12, 0, 0]
    assert find_licenses(documents(spark, [])).count() == 0
