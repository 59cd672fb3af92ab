"""Toxicity marginals and formats of secrets against definitions that try every case. All texts are made up."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from liftlab.llm import html_extraction, personal_data, prefix_forest, secrets, toxic_spans


def test_marginals_equal_the_sum_over_all_taggings():
    rng = np.random.default_rng(5)
    model = toxic_spans.Model(np.zeros(4, np.float32), -1.3, 0.8, 0.0)
    steps, chains = 9, 6
    odds = np.exp(rng.normal(size=(steps, chains)))
    starts = rng.random((steps, chains)) < 0.2
    starts[0] = True
    found = toxic_spans._marginals(odds, starts, model)
    for chain in range(chains):
        total, toxic = 0.0, np.zeros(steps)
        for tags in itertools.product([0, 1], repeat=steps):
            weight = 1.0
            for t, tag in enumerate(tags):
                before = 0 if starts[t, chain] else tags[t - 1]
                if tag:
                    weight *= odds[t, chain] * np.exp(model.after_toxic if before else model.after_clean)
            total += weight
            toxic += weight * np.array(tags)
        assert np.allclose(found[:, chain], toxic / total)


def test_formats_of_secrets_match_plain_patterns():
    rng = random.Random(12)
    pieces = ["password", "API_key", "apikey", "Token", "=", ":", " ", "'", '"', "AKIA", "AKIAB", "0f3a", "deadbeef", "A1B2C3", "xyz", "-", "é", "\n"]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 25)))
        plain = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 12]
        plain += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        plain += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert sorted(plain) == sorted(s for s in secrets.secret_spans(text) if s[0] != "random")


@pytest.mark.parametrize("schema, operator", [
    ("page_id long, url string, html string", lambda df: html_extraction.main_texts(df, html_extraction.train())),
    ("vec_id long, embedding array<double>", lambda df: prefix_forest.nearest(df, "vec_id % 20 = 0")),
    ("doc_id long, text string", lambda df: personal_data.find_personal_data(df, personal_data.train(["we met near the river"] * 3)))])
def test_empty_tables_give_empty_results(spark, schema, operator):
    assert operator(spark.createDataFrame([], schema)).collect() == []
