"""Training data for the license classifier: common names and opening text of well-known public licenses."""

from __future__ import annotations

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"

LICENSE_NAMES = {
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "apache": [
        "Apache License",
        "Apache License, Version 2.0",
        "Apache-2.0",
        "Apache Software License",
    ],
    "bsd": ["BSD License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-style license"],
    "cc-by": [
        "CC BY 4.0",
        "CC BY 3.0",
        "CC BY license",
        "Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-nc": [
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial",
    ],
    "cc-by-nd": [
        "CC BY-ND",
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "cc-by-sa": [
        "CC BY-SA",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike",
    ],
    "epl": ["Eclipse Public License", "Eclipse Public License v2.0", "EPL-2.0"],
    "gpl": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU GPL",
        "GPL-3.0",
        "GPLv3",
    ],
    "isc": ["ISC License", "ISC"],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
    ],
    "mit": ["MIT License", "MIT", "Expat License"],
    "mpl": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"],
    "public-domain": ["CC0", "CC0 1.0 Universal", "Unlicense"],
}

# License grant sentences, with a placeholder for the license name.
GRANT_TEMPLATES = [
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the {}; see the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "This software is made available under the {}.",
    "Published under {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]

_GNU_NOTICE_TEMPLATE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free "
    "Software Foundation"
)
NOTICES = {
    "agpl": [_GNU_NOTICE_TEMPLATE.format("GNU Affero General Public License")],
    "apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License."
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met"
    ],
    "gpl": [_GNU_NOTICE_TEMPLATE.format("GNU General Public License")],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted"
    ],
    "lgpl": [_GNU_NOTICE_TEMPLATE.format("GNU Lesser General Public License")],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files"
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    PROPRIETARY: [
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ],
}

# Synthetic negatives: licenses outside the known families, and sentences with license keywords but no grant.
UNKNOWN_LICENSE_NAMES = [
    "Harbor Public License",
    "Example Software License, Version 1.0",
    "Open Atlas License 2.0",
    "site terms",
]
HARD_NEGATIVES = [
    "She studied physics at MIT before moving abroad.",
    "Er kam mit dem Zug und fuhr mit dem Bus zurück.",
    "The Apache web server was restarted after version 2.4 was released.",
    "Bring your pilot license to the office.",
    "The bar is licensed to serve the general public.",
    "The GNU compiler runs on BSD systems as well.",
    "Mozilla published a new version of its browser.",
    "The eclipse drew a creative crowd to the commons.",
    "All seats are reserved, and human rights groups may attend.",
    "The library is free and open to the public.",
    "This work was done under difficult conditions.",
    "Please cc me when the source code of the project is available.",
    "The domain is public, but the file is confidential.",
    "Permission was granted to use the software for any purpose of the study.",
]


def templates() -> list[tuple[str, str]]:
    """Return ``(family, text)`` for each name or notice whose presence in a paragraph confirms the license family."""
    return [
        (family, text)
        for table in (LICENSE_NAMES, NOTICES)
        for family, texts in table.items()
        for text in texts
    ]


def examples() -> list[tuple[str, str]]:
    """Return ``(family, paragraph)`` training examples.

    Notices and hard negatives are oversampled to match license names, which appear once per grant template.
    """
    name_pairs = [
        (family, name)
        for family, names in {**LICENSE_NAMES, UNKNOWN: UNKNOWN_LICENSE_NAMES}.items()
        for name in names
    ]
    text_pairs = [
        (family, text)
        for family, texts in {**NOTICES, UNKNOWN: HARD_NEGATIVES}.items()
        for text in texts
    ]
    return [
        (family, grant.format(name))
        for family, name in name_pairs
        for grant in GRANT_TEMPLATES
    ] + text_pairs * len(GRANT_TEMPLATES)
