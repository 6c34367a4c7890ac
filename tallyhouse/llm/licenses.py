"""Licence notices in documents, found by a trained paragraph classifier.

A multinomial logistic regression over the notices' words, kept sparse by an L1 penalty,
gives each paragraph (a line with text) the probability of each licence family or of none.
It is trained on the notices below, alone and inside other text, and on every paragraph of
the documents that has no notice as "none". These paragraphs also set the probability that
a family must exceed. Most word pairs of one of the family's notices must occur in the
paragraph, too.

All versions of a licence are one family, so numbers count as equal words. The version is
then read from the notice; where it states none, it stays unknown.

Notices may be wrapped, so neighbouring lines are also judged together, and each
notice is reported once, at its first line. A paragraph may name several licences.
Only lines near a word that every notice needs are compared, which loses none.

Everything runs as DataFrame operations inside the JVM.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.scratch import stored

#: Short notices as authors put them into their works, by licence family. Any number may
#: stand where they have one.
NOTICES = {
    "Apache": ["Licensed under the Apache License, Version 2.0.",
               "Released under the Apache License."],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files."],
    "ISC": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "You can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation."],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 3.",
             "You can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation."],
    "AGPL": ["Licensed under the GNU Affero General Public License, version 3.",
             "You can redistribute it and/or modify it under the terms of the GNU Affero "
             "General Public License as published by the Free Software Foundation."],
    "BSD": ["Released under the 3-Clause BSD License.", "Released under the BSD License.",
            "Redistribution and use in source and binary forms, with or without "
            "modification, are permitted."],
    "MPL": ["This file is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Licensed under the Mozilla Public License, Version 2.0."],
    "EPL": ["This program and the accompanying materials are made available under the terms of "
            "the Eclipse Public License v2.0.",
            "Licensed under the Eclipse Public License, Version 2.0."],
    "CC-BY": ["Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                 "License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                 "License."],
    "CC0": ["Dedicated to the public domain under CC0 1.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Proprietary": ["All rights reserved."],
}
#: How texts name the licences that have versions.
NAMES = {
    "Apache": r"apache\W+(?:software\W+)?licen[cs]e",
    "GPL": r"gnu\W+general\W+public\W+licen[cs]e",
    "LGPL": r"gnu\W+(?:lesser|library)\W+general\W+public\W+licen[cs]e",
    "AGPL": r"gnu\W+affero\W+general\W+public\W+licen[cs]e",
    "BSD": r"(?:clause\W+)?bsd",
    "MPL": r"mozilla\W+public\W+licen[cs]e",
    "EPL": r"eclipse\W+public\W+licen[cs]e",
    "CC-BY": r"(?:cc\W+by|attribution)",
    "CC-BY-SA": r"(?:by\W+sa|sharealike)",
    "CC-BY-NC": r"(?:by\W+nc|noncommercial)",
    "CC0": r"cc0",
}
NONE = "none"
FAMILIES = [NONE, *NOTICES]

#: Weight in training of all paragraphs without a notice; each notice weighs 40.
OTHERS_WEIGHT = 4000.0
#: Share of a notice's word pairs that must occur in the paragraph.
CONFIRMED_FROM = 0.7
#: A notice with its version has at most this many words.
NOTICE_WORDS = 40
#: Without the pairs that have one of these in them, no notice can be confirmed.
MARKS = ("licens|released|reserved|distribut|software|documentation|obtaining|published|binary|"
         "modif|mozilla|creative|dedicated|hereby|eclipse|accompanying|unencumbered|\\bcc")

_WORD = r"[\p{L}\p{N}]++(?:[.-][\p{L}\p{N}]++)*+"
_NUMBER = r"\d+(?:\.\d+)*"
#: Paragraphs with one of these may be notices and are no examples of "none".
_SPEAKS_OF_RIGHTS = ("licens", "licenc", "copyright", "rights reserved", "public domain",
                     "creative commons", "hereby granted", "redistribut",
                     "distribute this software", "unencumbered", "associated documentation")


def words(text: Column) -> Column:
    """Lower-case words, each number in them as 0; a hyphen stays inside a word such as by-nc."""
    return F.regexp_extract_all(F.regexp_replace(F.lower(text), _NUMBER, "0"), F.lit(_WORD),
                                F.lit(0))


def pairs(tokens: Column) -> Column:
    """Neighbouring words joined by a space."""
    return F.zip_with(F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))),
                      F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))),
                      lambda a, b: F.concat_ws(" ", a, b))


def notice_pairs() -> dict[tuple[str, str], tuple[set[str], set[str]]]:
    """By family and notice: its word pairs, and those that no other family's notices have."""
    every = {}
    for name, texts in NOTICES.items():
        for text in texts:
            tokens = re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", re.sub(_NUMBER, "0", text.lower()))
            every[name, text] = {f"{a} {b}" for a, b in zip(tokens, tokens[1:])}
    return {key: (own, own.difference(*(p for k, p in every.items() if k[0] != key[0])))
            for key, own in every.items()}


def notice_terms() -> list[str]:
    """Every word of the notices: what the classifier looks for."""
    return sorted({term for every, _ in notice_pairs().values() for pair in every
                   for term in pair.split(" ")})


def _terms(text: Column) -> Column:
    """The :func:`notice_terms` that occur in ``text``, sorted."""
    return F.sort_array(F.array_distinct(F.filter(
        words(text), lambda word: word.isin(notice_terms()))))


def _features(rows: DataFrame) -> DataFrame:
    """Add ``_features``: which of the :func:`notice_terms` are in ``terms``."""
    return CountVectorizerModel.from_vocabulary(
        notice_terms(), "terms", "_features", minTF=1.0, binary=True).transform(rows)


def split_paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, line, paragraph): every line with text; lines count from 0."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "paragraph")
                       ).filter(F.trim("paragraph") != "")


def other_paragraphs(docs: DataFrame) -> DataFrame:
    """(terms, paragraphs): all paragraphs without any notice, counted by the terms they hold."""
    speaks = reduce(or_, (F.lower("paragraph").contains(part) for part in _SPEAKS_OF_RIGHTS))
    return (split_paragraphs(docs).filter(~speaks)
            .groupBy(_terms(F.col("paragraph")).alias("terms"))
            .agg(F.count(F.lit(1)).alias("paragraphs")))


def _training_rows(others: DataFrame) -> DataFrame:
    """(terms, label, weight): notices alone and inside the most usual text, and all ``others``.

    The notices' weight doesn't depend on the number of documents: all ``others``
    together weigh ``OTHERS_WEIGHT``.
    """
    notices = others.sparkSession.createDataFrame(
        [(text, float(FAMILIES.index(name))) for name, texts in NOTICES.items() for text in texts],
        "notice string, label double").select(_terms(F.col("notice")).alias("notice"), "label")
    alone = notices.select(F.col("notice").alias("terms"), "label", F.lit(20.0).alias("weight"))
    usual = others.orderBy(F.desc("paragraphs"), "terms").limit(20).select("terms")
    inside = notices.join(F.broadcast(usual), F.lit(True)).select(
        F.array_union("notice", "terms").alias("terms"), "label", F.lit(1.0).alias("weight"))
    total = others.agg(F.sum("paragraphs")).first()[0] or 1
    return alone.unionByName(inside).unionByName(others.select(
        "terms", F.lit(0.0).alias("label"),
        (F.col("paragraphs") * (OTHERS_WEIGHT / total)).alias("weight")))


class LicenseModel:
    """The classifier and the probability from which a family counts."""

    def __init__(self, classifier: LogisticRegressionModel, threshold: float):
        self.classifier = classifier
        self.threshold = threshold

    def scores(self, paragraphs: DataFrame) -> DataFrame:
        """Add ``probabilities``: of each family, in the order of NOTICES, against "none".

        They follow from the ``terms`` of each row.
        """
        every = vector_to_array("_probabilities")
        against = F.transform(F.slice(every, 2, len(NOTICES)), lambda p: p / (p + every[0]))
        return (self.classifier.transform(_features(paragraphs))
                .withColumn("probabilities", against)
                .drop("_features", "_margins", "_probabilities", "_prediction"))


def train(docs: DataFrame) -> LicenseModel:
    """Train on the notices and on every paragraph of the documents without one.

    Paragraphs with the same terms are one weighted row, so the fit takes much less than
    the documents. A family must be likelier than in any of those paragraphs.
    """
    others = stored(other_paragraphs(docs), "license-examples")
    classifier = LogisticRegression(
        family="multinomial", elasticNetParam=1.0, regParam=1e-4, maxIter=20, tol=1e-4,
        featuresCol="_features", labelCol="label", weightCol="weight",
        rawPredictionCol="_margins", probabilityCol="_probabilities",
        predictionCol="_prediction").fit(_features(_training_rows(others)))
    model = LicenseModel(classifier, 0.5)
    highest = model.scores(others).agg(F.max(F.array_max("probabilities"))).first()[0]
    model.threshold = min(0.9, max(0.5, highest or 0.0))
    return model


def stated_version(family: str, text: Column) -> Column:
    """The version that ``text`` gives for the licence, such as 2.0 or 3-Clause, or null.

    It follows the name at once or, after the word "version", in the same sentence; or it
    stands before, as in "version 2 of the".
    """
    name, number = NAMES[family], r"(\d+(?:\.\d+)?)"
    after = rf"\b{name}(?:\W+|\b(?:(?!licen[cs]e)[^.])*?\bv(?:ersion)?\W*){number}"
    before = rf"\b{number}[^\w.]+(?:of[^\w.]+the[^\w.]+|(?=clause)){name}"
    found = F.coalesce(*(F.nullif(F.regexp_extract(F.lower(text), p, 1), F.lit(""))
                         for p in (after, before)))
    if family == "BSD":
        return F.concat(found, F.lit("-Clause"))
    return F.when(found.contains("."), found).otherwise(F.concat(found, F.lit(".0")))


def line_windows(docs: DataFrame) -> DataFrame:
    """(_row, doc_id, line, last, paragraph, around): neighbouring lines that may hold a notice.

    From each line on, windows grow until the lines after the first have ``NOTICE_WORDS``
    words, however many lines that takes; ``around`` is the longest of them. Lines without
    words are passed over, and windows without any of ``MARKS`` left out.
    """
    lines = F.filter(F.transform(F.split("text", "\n"), lambda text, at: F.struct(
        at.alias("line"), text.alias("text"), F.regexp_count(text, F.lit(_WORD)).alias("words"),
        F.lower(text).rlike(MARKS).alias("marked"))), lambda x: x["words"] > 0)

    def window(_: Column, at: Column) -> Column:
        reach = F.aggregate(
            F.slice("_lines", at + 2, NOTICE_WORDS),
            F.struct(F.lit(0).alias("words"), F.lit(1).alias("lines")),
            lambda got, x: F.struct(
                (got["words"] + x["words"]).alias("words"),
                (got["lines"] + (got["words"] < NOTICE_WORDS).cast("int")).alias("lines")))
        return F.slice("_lines", at + 1, reach["lines"])

    starts = (docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_row"))
              .filter(F.lower("text").rlike(MARKS)).select("_row", "doc_id", lines.alias("_lines"))
              .select("_row", "doc_id", F.explode(F.filter(
                  F.transform("_lines", window),
                  lambda lines: F.exists(lines, lambda x: x["marked"]))).alias("_next")))
    windows = starts.select(
        "_row", "doc_id", F.concat_ws("\n", "_next.text").alias("around"),
        F.explode(F.filter(F.transform("_next", lambda _, at: F.slice("_next", 1, at + 1)),
                           lambda part: F.exists(part, lambda x: x["marked"]))).alias("_part"))
    return windows.select(
        "_row", "doc_id", F.col("_part")[0]["line"].alias("line"),
        F.element_at("_part", -1)["line"].alias("last"),
        F.concat_ws("\n", "_part.text").alias("paragraph"), "around")


def _once(found: Column) -> Column:
    """Of windows that overlap, the one with the most of the notice for its lines."""

    def add(kept: Column, new: Column) -> Column:
        before = F.try_element_at(kept, F.lit(-1))
        return (F.when((F.size(kept) == 0) | (before["last"] < new["line"]),
                       F.concat(kept, F.array(new)))
                .when(new["worth"] > before["worth"],
                      F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(new)))
                .otherwise(kept))

    return F.aggregate(F.array_sort(found), F.filter(found, lambda _: F.lit(False)), add)


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """(doc_id, line, license, probability, overlap, paragraph) of every confirmed notice.

    ``license`` is the family with its version, such as GPL-2.0, or the family alone if the
    notice states no version.
    """
    windows = line_windows(docs).withColumn("_pairs", pairs(words(F.col("paragraph"))))
    shares = {name: [F.lit(0.0), F.lit(0.0)] for name in NOTICES}
    for (name, _), (every, own) in notice_pairs().items():
        share, named = (F.size(F.array_intersect(F.array(*map(F.lit, sorted(p))), "_pairs"))
                        / len(p) for p in (every, own))
        # Pairs of its own tell a family from one with a similar wording.
        shares[name].append(F.when(named >= 0.5, share).otherwise(0.0))
    overlaps = F.array(*(F.greatest(*each) for each in shares.values()))
    confirmed = (windows.withColumn("_overlaps", overlaps).drop("_pairs")
                 .filter(F.array_max("_overlaps") >= CONFIRMED_FROM))
    families = F.transform(F.array(*map(F.lit, NOTICES)), lambda name, at: F.struct(
        name.alias("family"), F.get("probabilities", at).alias("probability"),
        F.get("_overlaps", at).alias("overlap")))
    likely = (model.scores(confirmed.withColumn("terms", _terms(F.col("paragraph"))))
              .select("_row", "doc_id", "line", "last", "paragraph", "around", F.inline(families))
              .filter((F.col("probability") > model.threshold)
                      & (F.col("overlap") >= CONFIRMED_FROM)))
    version = F.coalesce(*(F.when(F.col("family") == name, stated_version(name, F.col("around")))
                           for name in NAMES))
    worth = F.col("overlap") - (F.col("last") - F.col("line")) * 0.1
    return (likely.withColumn("license", F.concat_ws("-", "family", version))
            .groupBy("_row", "doc_id", "family")
            .agg(F.collect_list(F.struct("line", "last", worth.alias("worth"), "probability",
                                         "overlap", "paragraph", "license")).alias("_found"))
            .select("doc_id", F.explode(_once(F.col("_found"))).alias("_one"))
            .select("doc_id", "_one.line", "_one.license", "_one.probability", "_one.overlap",
                    "_one.paragraph"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence notice in the documents.

    Null and empty texts have no notices; repeated rows are searched one by one.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return find_licenses(docs, train(docs))
