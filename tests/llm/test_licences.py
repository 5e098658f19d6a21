"""Licence statements: notices in running text, near misses, and odd texts."""

import textwrap

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import licences
from ledgerline.llm.licence_notices import NOTICES, OTHER_TEXTS


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return licences.fit(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"), 500)


def test_every_notice_is_found(model):
    for family, notices in NOTICES.items():
        for notice in notices:
            assert model.classify(notice)[0] == family, notice
            assert model.classify(f"Some words first. {notice.upper()} And some after it.")[0] == family, notice


def test_other_texts_state_no_licence(model):
    others = ["", "   ", "He lost his driving license in 2012.", "The MIT campus is large.", "Licensed to drive.", *OTHER_TEXTS]
    assert {model.classify(t)[0] for t in others} == {licences.UNKNOWN}


MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions:"
)
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:"
)
GPL = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
)


@pytest.mark.parametrize("family, text", [("mit", MIT), ("bsd", BSD), ("gpl", GPL)])
@pytest.mark.parametrize("width", [40, 70, 100])
@pytest.mark.parametrize("mark", ["", "# ", " * "])
def test_wrapped_notices(model, family, text, width, mark):
    notice = textwrap.wrap(text, width)
    for before in (["Copyright (c) 2020 The Authors", ""], ["Copyright (c) 2020 The Authors. All rights reserved."]):
        lines = [mark + line for line in [*before, *notice, "", "The library reads tables and writes events.", "It has no settings."]]
        [(first, last, found, *_)] = model.statements("\n".join(lines))
        assert found == family
        assert first == len(before) and first < last < len(before) + len(notice)


def test_notices_do_not_cross_blank_lines(model):
    lines = textwrap.wrap(BSD, 40)
    assert model.statements("\n".join(lines)) and not model.statements("\n\n".join(lines))


def test_columns(spark, model):
    texts = [None, "", "Intro é\nReleased under the MIT License.\nmore", "plain text " * 50_000]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, family string")
    got = [r[0] for r in docs.select(licences.licence_statements(F.col("text"), model)).collect()]
    assert [[(s.start, s.end, s.family) for s in r] for r in got] == [[], [], [(8, 39, "mit")], []]
