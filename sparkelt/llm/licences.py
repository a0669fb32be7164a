"""Licence scans: which paragraphs of a text state a licence, and of which family.

A multinomial logistic regression over the words and word pairs of notices classifies every paragraph. It is
trained on the notices below, with and without missing words, against all ordinary paragraphs of the
corpus. A paragraph whose best family stays under a calibrated probability is "unknown"; the others
are compared with their family's notices, which confirms or questions the prediction.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkelt.llm.common import stored

_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
_RECEIVED = "You should have received a copy of the GNU {} along with this program."
#: The usual wording of licence headers and short licences, paragraph by paragraph, by licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS basis, without warranties or conditions of any kind, either express or implied."],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "This program is free software: " + _GNU.format("General Public License", 3), _RECEIVED.format("General Public License")],
    "lgpl": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; " + _GNU.format("Lesser General Public License", "2.1"), _RECEIVED.format("Lesser General Public License")],
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: " + _GNU.format("Affero General Public License", 3), _RECEIVED.format("Affero General Public License")],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "mozilla": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
        "If a copy of the MPL was not distributed with this file, you can obtain one at mozilla.org."],
    "eclipse": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "Released under the Eclipse Public License."],
    "creative commons": [
        "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "public domain": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "This work is dedicated to the public domain under CC0 1.0."],
    "all rights reserved": ["All rights reserved.", "Copyright the authors. All rights reserved."],
}
FAMILIES = [*NOTICES]
NOTICE_WORDS = sorted({word for texts in NOTICES.values() for text in texts for word in re.findall("[a-z0-9]+", text.lower())})
#: A line break within a sentence after a line of at most 100 characters, as wrapped text has them, with the
#: comment marks that may open the next line.
WRAPPED = (r"\n(?<=(?:^|\n)[^\n]{1,99}[\p{L}\p{N},;/()'\"-][ \t\r]{0,2}\n)"
           r"[ \t]*(?:[#*;]+|//+|--+)?[ \t]*(?=[\p{L}\p{N}(\"'])")


def _hashed(rows: DataFrame) -> DataFrame:
    """``rows`` with the sparse vector of their ``terms``."""
    return HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 13, binary=True).transform(rows)


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _with_terms(rows: DataFrame) -> DataFrame:
    """``rows`` with what their ``words`` share with the notices: ``terms`` (words that some notice has, pairs of
    them that stand together, and how many other words there are, by powers of two) and ``telling``, the share of
    different words that notices have."""
    known = F.transform("words", lambda word: F.when(word.isin(NOTICE_WORDS), word))
    after = F.slice("known", F.lit(2), F.size("known"))
    pairs = F.zip_with("known", after, lambda a, b: F.concat(a, F.lit(" "), b))
    different = F.size(F.array_distinct("words"))
    singles = F.array_distinct(F.array_compact("known"))
    others = F.concat(F.lit("other words: "), F.floor(F.log2(different - F.size("singles") + 1)).cast("string"))
    return (rows.withColumn("known", known).withColumn("singles", singles)
            .withColumn("terms", F.concat("singles", F.array_distinct(F.array_compact(pairs)), F.array(others)))
            .withColumn("telling", F.size("singles") / different).drop("words", "known", "singles"))


def paragraphs(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``paragraph`` (from 0) and ``words`` of every paragraph that has words. A short line that
    does not end a sentence goes on in the next one, so wrapped text stays whole; marks of comments are left out."""
    whole = F.regexp_replace(F.col(text), WRAPPED, " ")
    lines = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(whole, "\n")).alias("paragraph", "line"))
    return lines.select("doc_id", "paragraph", words_of(F.col("line")).alias("words")).where("size(words) > 0")


@dataclass
class LicenceModel:
    classifier: LogisticRegressionModel
    threshold: float


def licence_terms(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``paragraph``, ``terms`` and ``telling`` of every paragraph: all that learning and scanning need."""
    return _with_terms(paragraphs(docs, text, doc_id))


def find_licences(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``scan_licences`` with a model learned from the same ``docs``, whose texts are read once for both."""
    terms = stored(licence_terms(docs, text, doc_id), "licence_terms")
    return _scan(terms, _train(terms))


def train_licences(docs: DataFrame, ordinary: int = 5000, variants: int = 40) -> LicenceModel:
    """Fit on the notices and on every ordinary paragraph of ``docs``; together these weigh as much as
    ``ordinary`` notices at most. The threshold is the least probability, in thousandths, that at most one in a
    thousand of them reaches."""
    return _train(stored(licence_terms(docs), "licence_terms"), ordinary, variants)


def _train(terms: DataFrame, ordinary: int = 5000, variants: int = 40) -> LicenceModel:
    notices = terms.sparkSession.createDataFrame([(at, text) for at, family in enumerate(FAMILIES) for text in NOTICES[family]], "label int, text string")
    known = (notices.select("label", words_of(F.col("text")).alias("words"), F.explode(F.sequence(F.lit(0), F.lit(variants))).alias("variant"))
             .select("label", F.filter("words", lambda word: (F.col("variant") == 0) | (F.pmod(F.xxhash64(word, "variant"), F.lit(8)) > 0)).alias("words")))
    usual = terms.where("telling < 0.6")
    count = usual.count()
    weight = min(ordinary / max(count, 1), 1.0)
    rows = (_with_terms(known).select("label", F.lit(1.0).alias("weight"), "terms")
            .unionByName(usual.select(F.lit(len(FAMILIES)).alias("label"), F.lit(weight).alias("weight"), "terms")))
    classifier = LogisticRegression(regParam=1e-4, elasticNetParam=0.2, maxIter=30, family="multinomial", weightCol="weight").fit(_hashed(rows))
    best = F.array_max(F.slice(vector_to_array("probability"), 1, len(FAMILIES)))
    reached = classifier.transform(_hashed(usual)).groupBy(F.floor(best * 1000).cast("int").alias("best")).count().collect()
    above, threshold = 0, 1.0
    for row in sorted(reached, reverse=True):
        above += row["count"]
        if above > count / 1000:
            break
        threshold = row["best"] / 1000
    return LicenceModel(classifier, min(max(threshold, 0.5), 0.9))


def scan_licences(docs: DataFrame, model: LicenceModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row for each paragraph that looks like a licence: ``doc_id``, ``paragraph``, ``family``
    ("unknown" under the threshold), ``probability``, ``template_share`` (of the words of the
    family's closest notice, how many the paragraph has) and ``confirmed`` (at least 0.7).

    Null and empty texts give no rows; repeated rows of ``docs`` give repeated rows."""
    return _scan(licence_terms(docs, text, doc_id), model)


def _scan(terms: DataFrame, model: LicenceModel) -> DataFrame:
    scored = model.classifier.transform(_hashed(terms))
    shares = F.slice(vector_to_array("probability"), 1, len(FAMILIES))
    found = (scored.select("doc_id", "paragraph", "terms", vector_to_array("probability")[len(FAMILIES)].alias("none"), shares.alias("shares"))
             .where("none < 0.5").withColumn("probability", F.array_max("shares")))
    at = F.array_position("shares", F.col("probability")).cast("int") - 1
    names = F.array(*map(F.lit, FAMILIES))
    notices = F.array(*[F.array(*[words_of(F.lit(notice)) for notice in NOTICES[family]]) for family in FAMILIES])
    share = F.array_max(F.transform(notices[at], lambda notice: F.size(F.array_intersect("terms", notice)) / F.size(F.array_distinct(notice))))
    return found.select(
        "doc_id", "paragraph", F.when(F.col("probability") >= model.threshold, names[at]).otherwise("unknown").alias("family"),
        "probability", share.alias("template_share"), (share >= 0.7).alias("confirmed"))
