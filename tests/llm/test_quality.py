"""Quality model, line rules and license scan."""

import itertools
import re

import numpy as np

import corpus_pipeline
from fleetpulse.llm.labelled import held_out
from fleetpulse.llm.license_scan import BAND, TEMPLATES, align, scan_licenses
from fleetpulse.llm.license_texts import license_texts
from fleetpulse.llm.line_rules import N_MEASURES, LineField, judge_documents, keep_content, text_form
from fleetpulse.llm.quality_model import N_FEATURES, RANK, FactorisationMachine, keep_good, score_documents

LABELS = "doc_id long, quality int"


def test_held_out_documents_are_told_apart(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    scored = score_documents(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in scored]) > 0.9
    judged = judge_documents(spark, tables).where("not base_failed").join(labels, "doc_id").collect()
    assert np.mean([r["kept"] == bool(r["quality"]) for r in judged]) > 0.85


def test_rules_judge_a_filtered_corpus_as_the_whole_one(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    left = labels.where((labels["quality"] == 1) | held_out(labels["doc_id"])).select("doc_id")
    docs = spark.read.parquet(f"{tables}/documents.parquet").join(left, "doc_id", "left_semi")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_content(spark, docs, tables).collect()}
    judged = judge_documents(spark, tables).join(left, "doc_id", "left_semi").collect()
    assert kept == {r["doc_id"] for r in judged if r["kept"]}
    assert any(not r["kept"] and not r["base_failed"] for r in judged)


def test_pairs_are_weighed_by_the_product_of_their_vectors():
    random = np.random.default_rng(1)
    model = FactorisationMachine(0.3, random.normal(size=N_FEATURES), random.normal(size=(N_FEATURES, RANK)))
    numbers, values = np.array([3, 70, 900, 5000]), np.array([0.5, 0.1, -0.2, 0.4])
    margin = 0.3 + model.weights[numbers] @ values
    for i, j in itertools.combinations(range(4), 2):
        margin += model.vectors[numbers[i]] @ model.vectors[numbers[j]] * values[i] * values[j]
    assert np.isclose(model.score([(numbers, values)])[0], 1 / (1 + np.exp(-margin)))


def test_viterbi_finds_the_best_labels():
    random = np.random.default_rng(6)
    for n in (1, 2, 7):
        field = LineField(random.normal(size=(N_MEASURES, 8)), random.normal(size=(2, 2)))
        lines = random.integers(0, 8, (n, N_MEASURES))
        scores = field.scores(lines)

        def total(labels):
            return scores @ np.array(labels) + sum(field.moves[a, b] for a, b in itertools.pairwise(labels))

        assert tuple(field.content(lines).astype(int)) == max(itertools.product((0, 1), repeat=n), key=total)


def test_counts_of_a_text():
    form = text_form("a b c a b c\nd ü#\n\nd ü#\n \n")
    assert (form.n_words, form.word_chars, form.n_symbols, form.n_dup_lines, form.n_repeat_words) == (10, 12, 2, 1, 6)
    assert text_form(None).base_failed and text_form("\n").n_words == 0


def test_filters_take_odd_rows_and_tables_without_labels(spark, docs_of, odd_texts):
    docs = docs_of([*odd_texts, (None, "null id", None)])
    for labels in (spark.createDataFrame([], LABELS), spark.createDataFrame([(4, 1), (9, 0), (None, 1), (5, None)], LABELS)):
        for keep in (keep_good, keep_content):
            assert keep(docs, labels).columns == docs.columns
            assert keep(docs, labels).count() <= docs.count()
            assert keep(docs.limit(0), labels).count() == 0


def test_notices_are_found_with_their_place(docs_of, odd_texts):
    changed = TEMPLATES["BSD"].replace("with or without", "with and without").upper()
    texts = [f"Größe eins. {TEMPLATES['MIT']}\nmore", changed, f"x {TEMPLATES['Apache-2.0 header']} y", "the license of a car", *odd_texts]
    found = [tuple(r) for r in scan_licenses(docs_of(texts)).orderBy("doc_id").collect()]
    assert [(i, name) for i, name, *_ in found] == [(0, "MIT"), (1, "BSD"), (2, "Apache-2.0 header")]
    assert texts[0][found[0][3] : found[0][4]] == "Released under the MIT License"
    assert found[0][2] == found[2][2] == 1.0 and 0.8 <= found[1][2] < 1


def test_complete_licenses_are_found_as_a_whole(docs_of):
    licenses = license_texts()
    changed = licenses["BSD-3-Clause"].replace("COPYRIGHT HOLDERS AND", "REGENTS AND ALL OTHER").replace("\n", "\n# ")
    texts = [f"Größe.\n\n{text}\nmore words" for text in licenses.values()]
    texts += [changed, f"one {licenses['ISC']} two {licenses['MIT']} three {licenses['ISC']}"]
    found = [tuple(r) for r in scan_licenses(docs_of(texts)).orderBy("doc_id", "start").collect()]
    assert [name for _, name, *_ in found] == [*licenses, "BSD-3-Clause", "ISC", "MIT", "ISC"]
    for (i, _, coverage, start, end), text in zip(found, licenses.values()):
        assert coverage == 1.0
        assert re.findall(r"\w+", texts[i][start:end]) == re.findall(r"\w+", text)
    assert 0.9 < found[len(licenses)][2] < 1


def test_a_banded_alignment_equals_a_full_one():
    random = np.random.default_rng(4)
    for _ in range(200):
        template = random.integers(0, 50, 30).tolist()
        words = list(template)
        for _ in range(random.integers(0, BAND)):  # words left out, added or changed
            place = int(random.integers(0, len(words)))
            words[place : place + int(random.integers(0, 2))] = random.integers(50, 99, random.integers(0, 2)).tolist()
        before = random.integers(50, 99, 20).tolist()
        text = before + words + before
        assert align(template, text, len(before)) == align(template, text, len(before), band=len(text))


def test_names_variants_and_versions_tell_licenses_apart(docs_of):
    gpl = "This work is licensed under the GNU General Public License"
    cases = {
        "Licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0"],
        "Licensed under CC BY-NC-SA 3.0.": ["CC-BY-NC-SA-3.0"],
        "Licensed under CC BY 4.0, see below.": ["CC-BY-4.0"],
        "Licensed under CC BY 4.7.": [],
        f"{gpl}, version 2.": ["GPL-2.0"],
        f"{gpl} v3.0": ["GPL-3.0"],
        f"{gpl}, version 3.1.": [],
        f"{gpl.replace('General', 'Lesser General')}, version 2.1.": ["LGPL-2.1"],
        f"{gpl.replace('General', 'Affero General')}, version 3.": ["AGPL-3.0"],
        "Licensed under the Apache License, Version 1.1.": ["Apache-1.1"],
        "Released under the Old MIT License.": [],
        "// SPDX-License-Identifier: Apache-2.0": ["Apache-2.0 tag"],
        "SPDX-License-Identifier: GPL-2.0-or-later\nint x;": ["GPL-2.0-or-later tag"],
        "SPDX-License-Identifier: MIT-Modern-Variant": [],
        "Licensed under the GPLv3.": ["GPL-3.0 as GPLv3"],
        "Licensed under the GNU LGPL v2.1 or later": ["LGPL-2.1 as LGPL v2.1"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0 notice"],
        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License": ["CC-BY-NC-ND-3.0 notice"],
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)": ["BSL-1.0"],
        "This file is not released under the MIT License.": [],
        f"{gpl.replace('is', 'is not')}, version 3.": [],
        "It isn't yet licensed under the GPLv3.": [],
        "Do not edit.\nReleased under the MIT License.": ["MIT"],
        "# DO NOT EDIT\n# Released under the MIT License.": ["MIT"],
        TEMPLATES["GPL-3.0 header"].replace("version 3", "version 2"): ["GPL-2.0 header"],
        # Made up for the test: a license derived from another one.  It ends
        # with the notice to put into files.
        license_texts()["GPL-3.0"].replace("GNU General Public", "GNU Affero General Public"): ["AGPL-3.0 header"],
    }
    found = scan_licenses(docs_of(list(cases))).collect()
    assert [[r["license"] for r in found if r["doc_id"] == i] for i in range(len(cases))] == list(cases.values())
