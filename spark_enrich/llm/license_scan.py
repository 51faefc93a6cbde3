"""Recognition of licence notices in document texts, paragraph by paragraph.

Paragraphs (lines of text) are read in overlapping windows, so a notice is found whatever
else its line holds. A logistic regression over hashed words and word pairs, of which only
those that notices use count, assigns a window to a licence family or to none. It is trained
on the notices below, cut into stretches as documents quote them, and on the other text that
it has to tell from them: all windows of the documents that hold a word of the notices' own
but no notice. A prediction counts only if it is surer than nearly all such text gets, and if
the window holds nearly all of a stretch of a notice of the predicted family.

Training and scanning use Spark's own DataFrame functions and machine-learning library,
without Python on the executors.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_enrich.llm.columns import let
from spark_enrich.operators.storage import store

_AS_IS = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.")


def _gnu(name: str, work: str, version: str) -> tuple[str, ...]:
    """The notice that the GNU licences ask for, and how they are cited."""
    return (
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License "
        f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} Public License for more details.",
        f"You should have received a copy of the GNU {name} Public License along with this {work}.",
        f"Licensed under the GNU {name} Public License, version {version}.",
    )


def _spdx(*identifiers: str) -> tuple[str, ...]:
    return tuple(f"SPDX-License-Identifier: {i}" for i in identifiers)


def _gnu_spdx(name: str, *versions: str) -> tuple[str, ...]:
    return _spdx(*[f"{name}-{v}{suffix}" for v in versions for suffix in ("", "-only", "-or-later")])


# The notices of each family, from the licences' public texts, and how it is cited.
NOTICES: dict[str, tuple[str, ...]] = {
    "apache": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "See the License for the specific language governing permissions and limitations under the License.",
        *_spdx("Apache-1.1", "Apache-2.0"),
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        _AS_IS, "Released under the MIT License.", "Licensed under the MIT License.", *_spdx("MIT", "MIT-0"),
    ),
    "gpl": (*_gnu("General", "program", "3"), *_gnu("General", "program", "2"),
            "This file is licensed under the GNU General Public License, version 3.", *_gnu_spdx("GPL", "2.0", "3.0")),
    "lgpl": (*_gnu("Lesser General", "library", "2.1"), *_gnu("Lesser General", "program", "3"), *_gnu_spdx("LGPL", "2.0", "2.1", "3.0")),
    "agpl": (*_gnu("Affero General", "program", "3"), *_gnu_spdx("AGPL", "3.0")),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.",
        "Licensed under the BSD 3-Clause License.", "Licensed under the BSD 2-Clause License.", "Licensed under the BSD License.",
        *_spdx("BSD-2-Clause", "BSD-3-Clause", "0BSD"),
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License, Version 2.0.", *_spdx("MPL-1.1", "MPL-2.0"),
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
        "Licensed under the ISC License.", *_spdx("ISC"),
    ),
    "creative commons": (
        *[f"Licensed under CC {kind} 4.0." for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")],
        *[f"This work is licensed under a Creative Commons {kind} 4.0 International License."
          for kind in ("Attribution", "Attribution-ShareAlike", "Attribution-NonCommercial", "Attribution-NoDerivatives",
                       "Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-NoDerivatives")],
        *_spdx(*[f"CC-{kind}-{v}" for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for v in ("3.0", "4.0")]),
    ),
    "public domain": (
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means.",
        _AS_IS,
        "To the extent possible under law, the author has waived all copyright and related rights to this work. CC0 1.0",
        *_spdx("Unlicense", "CC0-1.0"),
    ),
}
# Words in a stretch of a notice and in a window of a paragraph. Windows start every STRETCH words, so each stretch lies whole in one.
STRETCH, WINDOW = 12, 24
# Most notices hold one of these; for the others _gate() adds a word of their own. Paragraphs without any are not classified.
KEYWORDS = "licen[cs]|permission|redistribut|unencumbered|copyright|GNU|creative commons|SPDX|\\bCC0?\\b"
# Text that holds so much of a notice's stretch is no example of other text.
RESEMBLES = 0.5
OTHER = 0.0
# The weight of a stretch of a notice in training. All other text together weighs no more than all stretches.
NOTICE_WEIGHT = 20.0
EXAMPLES_PER_TASK = 50_000


def _tokens(paragraph: Column) -> Column:
    return F.array_remove(F.split(F.lower(paragraph), "[^\\p{L}\\p{N}]+"), "")


def _pairs(tokens: Column) -> Column:
    return let(tokens, lambda t: F.when(F.size(t) > 1, F.zip_with(
        F.slice(t, 1, F.size(t) - 1), F.slice(t, 2, F.size(t) - 1), lambda a, b: F.concat_ws(" ", a, b))).otherwise(
            F.array().cast("array<string>")))


def _hashed(width: int) -> HashingTF:
    return HashingTF(inputCol="terms", outputCol="features", numFeatures=width, binary=True)


def _cut(tokens: Column, size: int, step: int) -> Column:
    """Runs of ``size`` tokens, one every ``step`` and the last at the end; shorter texts stay whole."""
    return let(tokens, lambda t: F.transform(
        F.sequence(F.lit(0), F.ceil(F.greatest(F.size(t) - size, F.lit(0)) / step).cast("int")),
        lambda k: F.slice(t, F.greatest(F.least(k * step, F.size(t) - size), F.lit(0)) + 1, size)))


def _share_of_notice(terms: Column, label: Column, stretches: list[list[list[str]]]) -> Column:
    """The largest share of a stretch's word pairs, over the stretches of family ``label``, that ``terms`` hold."""
    return F.array_max(F.transform(F.get(F.lit(stretches), label.cast("int") - 1),
                                   lambda s: F.size(F.array_intersect(s, terms)) / F.size(s)))


def _gate(stretches: list[list[str]]) -> str:
    """A pattern that every stretch of a notice holds: the keywords, and for stretches without any their longest word."""
    plain = [tokens for tokens in stretches if not re.search(KEYWORDS, " ".join(tokens), re.IGNORECASE)]
    words = {min(tokens, key=lambda word: (-len(word), word)) for tokens in plain}
    return f"(?i){KEYWORDS}|\\b(?:{'|'.join(sorted(words))})\\b"


def _notice_rows(spark: SparkSession) -> DataFrame:
    """``label, tokens`` for each stretch of a notice, without those that several families share."""
    rows = [(float(i), text) for i, texts in enumerate(NOTICES.values(), 1) for text in texts]
    notices = spark.createDataFrame(rows, "label double, text string")
    stretches = notices.select("label", F.explode(_cut(_tokens(F.col("text")), STRETCH, STRETCH // 2)).alias("tokens"))
    return stretches.groupBy("tokens").agg(F.min("label").alias("label"), F.max("label").alias("last")).where(
        "label = last").select("label", "tokens")


def _terms(tokens: Column) -> Column:
    return F.concat(tokens, _pairs(tokens))


def find_licenses(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 1 << 12,
    false_alarms: float = 0.001,
    min_contained: float = 0.75,
) -> DataFrame:
    """``id, families, notices`` for every row: the distinct families found, and ``line, family, confidence`` of each notice.

    Every paragraph is scanned. The threshold leaves at most a share ``false_alarms`` of the
    different windows that hold a word of the notices' own, but no notice, surer of a family,
    unless known notices would be lost by it. ``min_contained`` is the share of a notice's stretch
    that must stand in the text. Null and empty texts hold no notice; repeated
    rows are scanned each.
    """
    spark = docs.sparkSession
    notices = store(_notice_rows(spark), "licence-notices")
    stretches: list[list[list[str]]] = [[] for _ in NOTICES]
    for row in notices.select("label", F.array_distinct(_pairs(F.col("tokens"))).alias("pairs")).collect():
        stretches[int(row["label"]) - 1].append(row["pairs"])
    used = F.lit([r["term"] for r in notices.select(F.explode(_terms(F.col("tokens"))).alias("term")).distinct().collect()])

    def terms(tokens: Column) -> Column:
        return F.array_intersect(_terms(tokens), used).alias("terms")

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.split(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), "\n").alias("lines"))
    gate = F.lit(_gate([r["tokens"] for r in notices.select("tokens").collect()]))
    numbered = F.transform("lines", lambda line, i: F.struct(i.alias("line"), line.alias("text")))
    named = F.filter(numbered, lambda line: F.rlike(line["text"], gate))
    windows = rows.select("id", F.explode(named).alias("c")).select(
        "id", "c.line", F.explode(_cut(_tokens(F.col("c.text")), WINDOW, STRETCH)).alias("tokens"))
    candidates = store(windows.where(F.rlike(F.array_join("tokens", " "), gate)).select("id", "line", terms(F.col("tokens"))), "licence-candidates")

    resembles = F.greatest(*[_share_of_notice(F.col("terms"), F.lit(i), stretches) for i in range(1, len(NOTICES) + 1)])
    # Half of the other text teaches the model, the other half sets its threshold. Copies count once.
    other = store(candidates.select("terms").distinct().where(resembles < RESEMBLES).select(
        "terms", (F.xxhash64("terms") % 2 == 0).alias("learnt")), "other-text")
    learnt = other.where("learnt")
    n_learnt = learnt.count()
    weight = min(1.0, NOTICE_WEIGHT * notices.count() / max(n_learnt, 1))

    hashed = _hashed(width)
    examples = notices.select("label", F.lit(NOTICE_WEIGHT).alias("weight"), terms(F.col("tokens"))).unionByName(
        learnt.select(F.lit(OTHER).alias("label"), F.lit(weight).alias("weight"), "terms"))
    model: LogisticRegressionModel = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=1e-3, maxIter=20, standardization=False).fit(
            hashed.transform(examples).coalesce(1 + n_learnt // EXAMPLES_PER_TASK))

    def judged(windows: DataFrame) -> DataFrame:
        """Adds the likeliest family's number and its probability, the share of no family left aside."""
        scored = model.transform(hashed.transform(windows)).withColumn("p", F.slice(vector_to_array("probability"), 2, len(NOTICES)))
        return scored.withColumn("confidence", F.array_max("p")).withColumn("label", F.array_position("p", F.col("confidence")))

    # Rounded up to four digits, so few different values are counted however much text there is.
    surest = judged(other.where("not learnt").select("terms")).agg(
        F.percentile(F.ceil(F.col("confidence") * 10_000) / 10_000, F.lit(1 - false_alarms)).alias("p")).first()["p"]
    # Text that quotes unknown licences can be sure of a family, too; it must not hide the known notices.
    least_sure = judged(notices.select(F.col("label").alias("family"), terms(F.col("tokens")))).where("label = family").agg(F.min("confidence")).first()[0]
    threshold = min(max(surest or 0.0, 0.5), least_sure or 0.5)

    names = F.array(*map(F.lit, NOTICES))
    found = judged(candidates).where(
        (F.col("confidence") >= threshold) & (_share_of_notice(F.col("terms"), F.col("label"), stretches) >= min_contained)
    ).groupBy("id", "line", "label").agg(F.max("confidence").alias("confidence"))
    notices_found = F.sort_array(F.collect_list(F.struct(
        "line", F.get(names, F.col("label").cast("int") - 1).alias("family"), "confidence")))
    by_document = store(found.groupBy("id").agg(notices_found.alias("notices")), "documents-with-licences")
    everyone = rows.select("id")
    joined = everyone.join(by_document.withColumnRenamed("id", "found_id"), F.col("id").eqNullSafe(F.col("found_id")), "left")
    notice_list = F.coalesce("notices", F.array().cast(by_document.schema["notices"].dataType))
    return joined.select("id", F.array_distinct(F.transform(notice_list, lambda n: n["family"])).alias("families"),
                         notice_list.alias("notices"))
