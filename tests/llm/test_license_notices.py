"""Notices as pages and license files word them."""

from staffline.llm import license_scan

NOTICES = {
    "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007": "GPL-3.0",
    "Apache License Version 2.0, January 2004": "Apache-2.0",
    "Copyright 2023 Example Media Ltd. All rights reserved.": "proprietary",
    "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License; additional terms may apply.": "CC-BY-SA-4.0",
    "<p>Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
    "subject to the following conditions:</p>": "MIT",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.": "Apache-2.0",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
    "Apply for a driving license at the town hall. Permission to park is free of charge.": None,
    "The museum shows copyright law through the ages, and everyone may license a picture.": None,
}


def test_notices_are_recognised_within_paragraphs(spark):
    around = "We bake bread every day and sell it at the market. {} Opening hours are from nine to five."
    rows = [(2 * i + k, f"site{2 * i + k}.example/a.html", text if k else around.format(text.rstrip(".") + ".")) for i, text in enumerate(NOTICES) for k in (0, 1)]
    found = {r.page_id: r.license for r in license_scan.scan(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {text: (found[2 * i], found[2 * i + 1]) for i, text in enumerate(NOTICES)} == {text: (name, name) for text, name in NOTICES.items()}
