"""Licence notice phrases, and the labelled training paragraphs and matching templates generated from them."""

from __future__ import annotations

import random

UNKNOWN = "unknown"

# Common names and SPDX identifiers for each licence family. The last entry lists licences that belong to no family.
LICENCE_NAMES = {
    "apache": [
        "the Apache License, Version 2.0",
        "the Apache License",
        "the Apache Software License",
        "Apache-2.0",
    ],
    "mit": ["the MIT License", "an MIT-style license", "the Expat License", "MIT"],
    "bsd": [
        "the BSD License",
        "the 3-Clause BSD License",
        "a BSD-style license",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ],
    "mpl": [
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
        "MPL-1.1",
    ],
    "gpl": [
        "the GNU General Public License",
        "the GNU GPL",
        "the GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "lgpl": [
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "the LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "agpl": [
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "the AGPL",
        "AGPL-3.0",
        "AGPLv3",
    ],
    "cc-by": [
        "a Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ],
    "cc-by-sa": [
        "a Creative Commons Attribution-ShareAlike License",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ],
    "cc-by-nd": [
        "a Creative Commons Attribution-NoDerivatives License",
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
    ],
    "cc-by-nc": [
        "a Creative Commons Attribution-NonCommercial License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
    ],
    "public-domain": [
        "CC0 1.0 Universal",
        "CC0",
        "the Unlicense",
        "the Creative Commons Public Domain Dedication",
    ],
    "proprietary": ["a proprietary license", "an End User License Agreement"],
    UNKNOWN: [
        "the Eclipse Public License, Version 2.0",
        "the European Union Public License",
        "the GNU Free Documentation License",
        "the Artistic License 2.0",
        "the Boost Software License",
        "the Open Database License",
        "the license of the original",
        "the terms in the LICENSE file",
        "a custom license",
        "Zlib",
    ],
}

# Format strings for notices that mention a licence by name.
NOTICE_FORMATS = [
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "Content is available under {} unless otherwise noted.",
    "You can redistribute it and/or modify it under the terms of {}, version 2 or any later version.",
    "This program is published under {}, version 3.",
    "Use of this source code is governed by {} that can be found in the LICENSE file.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]

# Excerpts from the published licence texts that identify a family without naming it.
CLAUSES = {
    "apache": [
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "mpl": [
        "If a copy of the MPL was not distributed with this file, You can obtain one"
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "Dedicated to the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
}

# Synthetic hard negatives: sentences that share vocabulary with notices but neither grant nor reserve rights.
NON_LICENCE_PROSE = [
    "Copyright 2020 by the authors and contributors of this project.",
    "They studied at MIT and then moved to a small town by the sea.",
    "The Apache web server was updated to version 2.4 last night.",
    "The park is open to the general public, and no license is needed for fishing.",
    "All seats are reserved, and the rights of passengers are listed on the back of the ticket.",
    "A creative use of the commons was the topic of an international conference.",
    "Mozilla released a new version of its browser, which also runs on GNU and BSD systems.",
    "The restaurant is licensed under the laws of the state.",
    "It is not clear from the report what we have to do, or when it will be done.",
    "There were more of them than one would think, but none of us had been there before.",
]


def get_family_templates(family: str) -> list[str]:
    """Return a licence family's templates. A paragraph must contain most of one template to confirm the family."""
    name_templates = [
        f"{prefix} {name}"
        for prefix in ("under", "license", "identifier")
        for name in LICENCE_NAMES[family]
    ]
    return name_templates + CLAUSES.get(family, [])


def generate_labelled_paragraphs(per_family: int = 240) -> list[dict[str, str]]:
    """Generate synthetic training paragraphs labelled by licence family.

    Positive examples are notices and clause excerpts, alone or surrounded by prose. Other licences, plain prose and
    random word sequences are labelled unknown.
    """
    rng = random.Random(0)

    def sample_excerpt(clause: str) -> str:
        clause_words = clause.split()
        start = rng.randint(0, max(len(clause_words) - 8, 0))
        return " ".join(clause_words[start : start + rng.randint(8, 16)])

    notices = {
        family: [fmt.format(name) for fmt in NOTICE_FORMATS for name in names]
        for family, names in LICENCE_NAMES.items()
    }
    for family, clauses in CLAUSES.items():
        notices[family] += clauses + [sample_excerpt(clause) for clause in clauses * 16]
    vocabulary = sorted(
        {
            word
            for texts in (*notices.values(), NON_LICENCE_PROSE)
            for text in texts
            for word in text.split()
        }
    )

    def sample_prose() -> list[str]:
        return rng.sample(NON_LICENCE_PROSE, rng.choice([0, 0, 0, 1, 3]))

    def augment_notice(notice: str) -> str:
        retained_words = [
            word for word in notice.split() if not word.islower() or rng.random() > 0.05
        ]
        return " ".join([*sample_prose(), *retained_words, *sample_prose()])

    rows = [
        (family, augment_notice(texts[i % len(texts)]))
        for family, texts in notices.items()
        for i in range(per_family)
    ]
    rows += [
        (UNKNOWN, " ".join(sample_prose() + sample_prose()))
        for _ in range(2 * per_family)
    ]
    rows += [
        (UNKNOWN, " ".join(rng.sample(vocabulary, rng.choice([1, 3, 10, 40]))))
        for _ in range(4 * per_family)
    ]
    return [{"family": family, "text": text} for family, text in rows]
