"""License scans: notices by TF-IDF cosine, then inheritance along the path.

Sentences that may speak of rights are compared with license templates as sparse
TF-IDF vectors.  A file takes the license of its most similar sentence.  A file
without one takes that of the nearest directory above it which has a license
file or an index page with a notice.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.frames import pick, store

#: Titles, notices and sentences of license texts, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ("Apache License Version 2.0, January 2004",
                   "Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License"),
    "BSD-3-Clause": ("BSD 3-Clause License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                     "following conditions are met",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                     "derived from this software without specific prior written permission"),
    "CC-BY-4.0": ("This work is licensed under a Creative Commons Attribution 4.0 International License",
                  "Text is available under the Creative Commons Attribution 4.0 License",
                  "Creative Commons Attribution 4.0 International Public License",
                  "Licensed under CC BY 4.0"),
    "CC-BY-NC-4.0": ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
                     "Text is available under the Creative Commons Attribution-NonCommercial 4.0 License",
                     "Creative Commons Attribution-NonCommercial 4.0 International Public License",
                     "Licensed under CC BY-NC 4.0"),
    "CC-BY-SA-4.0": ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
                     "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License",
                     "Creative Commons Attribution-ShareAlike 4.0 International Public License",
                     "Licensed under CC BY-SA 4.0"),
    "GPL-3.0": ("GNU General Public License Version 3, 29 June 2007",
                "This work is licensed under the GNU General Public License, version 3",
                "redistribute it and/or modify it under the terms of the GNU General Public License version 3",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    "LGPL-3.0": ("GNU Lesser General Public License Version 3, 29 June 2007",
                 "This library is licensed under the GNU Lesser General Public License, version 3"),
    "MIT": ("The MIT License (MIT)",
            "Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
            "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished "
            "to do so, subject to the following conditions",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    "MPL-2.0": ("Mozilla Public License Version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    "proprietary": ("All rights reserved",),
}
SIMILARITY = 0.6
#: A line without any of these words is no notice.
NOTICE = r"(?i)licen[cs]e|copyright|rights\s+reserved|permission|redistribut|creative\s+commons"
#: Between tags, lines and sentences, so that a notice is compared without the text around it.
LINES = r"<[^>]*>|[\r\n]+|(?<=[.:!?])\s+(?=[A-Z])|;\s+(?!you may)"
WORD = r"[a-z0-9]+(?:\.[0-9]+)*"
#: Files that speak for the directory they lie in: license files, and index pages (an empty name).
GOVERNING = r"(?i)^((un)?licen[cs]e|copying|copyright|legal|terms|index|readme)?([.-].*)?$"


def _weighted(rows: DataFrame, key: str, idf: DataFrame, unseen: float) -> DataFrame:
    """``(key, word, weight)``: TF-IDF weights of each row's words, scaled to length one."""
    words = rows.select(key, F.explode(F.regexp_extract_all(F.lower("line"), F.lit(WORD), F.lit(0))).alias("word"))
    weights = (words.groupBy(key, "word").count().join(F.broadcast(idf), "word", "left")
               .withColumn("weight", F.col("count") * F.coalesce("idf", F.lit(unseen))))
    lengths = weights.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    return weights.join(lengths, key).select(key, "word", (F.col("weight") / F.col("length")).alias("weight"))


def notices(lines: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """``(line, license, score)`` for the distinct lines that resemble a template; ties go to the first name."""
    spark = lines.sparkSession
    known = spark.createDataFrame([(i, name, line) for i, (name, line) in enumerate(
        (name, line) for name, texts in sorted(templates.items()) for line in texts)], "template int, license string, line string")
    # The template table and its words are as small as the dictionary above.
    found = known.select("template", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("line"), F.lit(WORD), F.lit(0)))).alias("word"))
    count = known.count()
    idf = found.groupBy("word").agg((F.log(F.lit(1.0 + count) / (1 + F.count("*"))) + 1).alias("idf"))
    rare = math.log(1.0 + count) + 1
    mine = _weighted(known, "template", idf, rare).withColumnRenamed("weight", "other")
    each = _weighted(lines.select("line").distinct().withColumn("text", F.col("line")), "text", idf, rare)
    scores = (each.join(F.broadcast(mine), "word").groupBy("text", "template")
              .agg(F.sum(F.col("weight") * F.col("other")).alias("score")).where(F.col("score") >= similarity)
              .join(F.broadcast(known.drop("line")), "template"))
    best = F.max_by(F.struct("license", "score"), F.struct("score", -F.col("template"))).alias("best")
    return scores.groupBy("text").agg(best).select(F.col("text").alias("line"), "best.*")


def path_of(url: Column) -> Column:
    """Host and path of a URL, without scheme, query and fragment; other paths stay as they are."""
    return F.regexp_replace(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://", ""), r"[?#].*$", "")


def directory_of(path: Column) -> Column:
    """All up to the last slash; a path without one lies in the directory that it names."""
    return F.when(F.instr(path, "/") > 0, F.regexp_extract(path, r"(?s)^(.*)/", 1)).otherwise(path)


def scan(files: DataFrame, id_column: str = "page_id", path: str = "url", text: str = "html") -> DataFrame:
    """Each file with its license: ``(page_id, path, license, score, source, inherited_from)``.

    ``source`` is ``notice`` for a file's own and ``directory`` for an inherited
    one; a file with neither has nulls there.  A null text holds no notice, a
    null path inherits nothing, and repeated rows stay.
    """
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), LINES, -1), lambda line: line.rlike(NOTICE))
    rows = store(pick(files, page_id=id_column, path=path, text=text)
                 .select(F.col("page_id").cast("long").alias("page_id"), path_of(F.col("path")).alias("path"),
                         F.array_distinct(lines).alias("lines"))
                 .withColumn("directory", directory_of(F.col("path")))
                 .withColumn("row", F.monotonically_increasing_id()), "license_rows")
    said = rows.select("row", F.explode("lines").alias("line"))
    scored = store(notices(said), "license_notices")
    own = store(said.join(scored, "line").groupBy("row")
                .agg(F.max_by(F.struct("license", "score"), F.struct("score", "license")).alias("own")), "license_own")
    files_ = rows.drop("lines").join(own, "row", "left")

    name = F.substring_index("path", "/", -1)
    speaks = F.col("own").isNotNull() & F.when(F.instr("path", "/") > 0, name.rlike(GOVERNING)).otherwise(True)
    governed = (files_.where(speaks).groupBy("directory")
                .agg(F.max_by("own.license", F.struct("own.score", "own.license")).alias("given")))

    # Directories, not files, look for what governs them.
    asking = files_.where("own is null and directory is not null").select("directory").distinct()
    depth = F.size(F.split("directory", "/"))
    above = asking.select(F.col("directory").alias("below"), F.explode(F.transform(
        F.sequence(F.lit(1), depth), lambda n: F.array_join(F.slice(F.split("directory", "/"), 1, n), "/"))).alias("directory"))
    nearest = store(above.join(governed, "directory").groupBy("below")
                    .agg(F.max_by(F.struct("given", "directory"), F.length("directory")).alias("from")), "license_directories")
    inherited = nearest.select(F.col("below").alias("directory"), "from")
    result = files_.join(inherited, "directory", "left")
    mine = F.col("own").isNotNull()
    return result.select("page_id", "path", F.coalesce("own.license", "from.given").alias("license"), F.col("own.score").alias("score"),
                         F.when(mine, "notice").when(F.col("from").isNotNull(), "directory").alias("source"),
                         F.when(~mine, F.col("from.directory")).alias("inherited_from"))
