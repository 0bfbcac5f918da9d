"""Names and clauses of common licenses, and synthetic labelled training paragraphs generated from them."""

import random
from collections.abc import Iterator

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"

# Common license names by family.
LICENSE_NAMES = {
    "agpl": (
        "GNU Affero General Public License",
        "GNU AGPL",
        "AGPL-3.0",
        "AGPLv3 license",
    ),
    "apache": (
        "Apache License",
        "Apache Software License",
        "Apache-2.0",
        "Apache 2 license",
    ),
    "bsd": ("BSD License", "BSD 3-Clause", "BSD 2-Clause", "BSD-style license"),
    "cc-by": ("CC BY", "Creative Commons Attribution"),
    "cc-by-nc": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ),
    "cc-by-nd": (
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
    ),
    "cc-by-sa": (
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-Share Alike",
    ),
    "gpl": (
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPL license",
        "GPLv2 license",
        "GNU GPLv3",
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
    ),
    "mit": ("MIT License", "MIT-style license", "Expat License"),
    "mpl": ("Mozilla Public License", "MPL-2.0"),
    "public-domain": (
        "CC0 1.0",
        "CC0 Public Domain Dedication",
        "Creative Commons Zero",
        "The Unlicense",
    ),
}

# Excerpts from license texts and standard notices.
LICENSE_CLAUSES = {
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
    ),
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "Licensed under the GPL.",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction.',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
        "SPDX-License-Identifier: MIT",
        "Licensed under MIT.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one.",
    ),
    PROPRIETARY: (
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced in any form without prior written permission.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ),
}

# License grant templates, and the version suffixes that may follow a license name.
GRANT_TEMPLATES = (
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This project is distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "{}",
)
VERSION_SUFFIXES = (
    "",
    "",
    " 4.0",
    " 3.0",
    " 4.0 International",
    ", Version 2.0",
    ", version 3",
    " v2 or later",
)
COPYRIGHTS = (
    "Copyright (c) 2019 The Authors.",
    "Copyright 2004-2021 Example Inc. All rights reserved.",
)

# Hard negatives: licenses outside the known families, and synthetic sentences with license vocabulary but no grant.
OTHER_LICENSE_NAMES = (
    "Example Community License",
    "Open Font License",
    "Artistic License",
    "same terms",
    "Public License",
)
NEGATIVE_EXAMPLES = (
    "A driving license is required to rent the car.",
    "The restaurant is licensed to sell wine under local law.",
    "They studied at MIT and then founded a software company.",
    "The Apache server writes every request to a log file.",
    "The gnu is an antelope that the general public rarely sees.",
    "All seats are reserved for members, who have voting rights.",
    "The album was released under a new label.",
    "A creative use of the commons needs attribution of costs.",
    "The public can register a domain free of charge.",
    "Version 2.0 of the program runs on BSD and other systems.",
    "Permission to build was granted without any conditions.",
    "Send a copy by mail and cc the project office.",
)

# Example counts are per template, so each name is well represented even in families with many names.
EXAMPLES_PER_TEMPLATE = 40
EXAMPLES_PER_UNKNOWN_CATEGORY = 320


def get_license_templates() -> dict[str, tuple[str, ...]]:
    """Return the templates for each family. A paragraph must match one for its prediction to be confirmed."""
    return {
        family: LICENSE_NAMES.get(family, ()) + LICENSE_CLAUSES.get(family, ())
        for family in sorted(LICENSE_NAMES | LICENSE_CLAUSES)
    }


def generate_labelled_paragraphs(seed: int = 42) -> Iterator[tuple[str, str]]:
    """Yield ``(text, family)`` pairs: notices with random context and word dropout, plus negative examples."""
    rng = random.Random(seed)

    def generate_grant(name: str) -> str:
        return rng.choice(GRANT_TEMPLATES).format(name + rng.choice(VERSION_SUFFIXES))

    def drop_random_words(sentence: str) -> str:
        words = sentence.split()
        return " ".join(
            word for word in words if len(words) < 10 or rng.random() > 0.15
        )

    noise_words = " ".join(
        template
        for templates in (*get_license_templates().values(), NEGATIVE_EXAMPLES)
        for template in templates
    ).split()
    for family, templates in get_license_templates().items():
        for template in templates * EXAMPLES_PER_TEMPLATE:
            notice = (
                generate_grant(template)
                if template in LICENSE_NAMES.get(family, ())
                else drop_random_words(template)
            )
            prefix = rng.choice(
                ("", "", "", rng.choice(NEGATIVE_EXAMPLES), *COPYRIGHTS)
            )
            yield " ".join(
                [prefix, notice, *rng.choices(noise_words, k=rng.randrange(3))]
            ), family
    for _ in range(EXAMPLES_PER_UNKNOWN_CATEGORY):
        yield generate_grant(rng.choice(OTHER_LICENSE_NAMES)), UNKNOWN
        yield drop_random_words(
            " ".join(rng.sample([*NEGATIVE_EXAMPLES, COPYRIGHTS[0]], rng.randint(1, 2)))
        ), UNKNOWN
        yield " and ".join(rng.choices(noise_words, k=rng.randint(1, 6))), UNKNOWN
