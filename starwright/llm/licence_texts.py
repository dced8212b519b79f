"""Common names and notices of public licences, used to train the licence classifier and confirm its predictions."""

from typing import NamedTuple

UNKNOWN = "unknown"


class LicenceFamily(NamedTuple):
    """A licence family: `names` are substituted into `GRANT_TEMPLATES`; `notices` are sentences from its standard text."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


def _gnu_family(name: str, acronym: str, *versions: str) -> LicenceFamily:
    names = [f"GNU {name}", f"GNU {acronym}", acronym]
    for version in versions:
        names += [
            f"GNU {name} version {version}",
            f"{acronym} v{version}",
            f"{acronym}v{version}",
        ]
    notice = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        "as published by the Free Software Foundation"
    )
    return LicenceFamily(tuple(names), (notice,))


def _creative_commons_family(*variants: tuple[str, str]) -> LicenceFamily:
    names = [
        name
        for code, terms in variants
        for name in (f"CC {code}", f"Creative Commons {terms}")
    ]
    return LicenceFamily(
        tuple(
            name + version
            for name in names
            for version in ("", " 3.0", " 4.0", " 4.0 International")
        )
    )


FAMILIES = {
    "MIT": LicenceFamily(
        ("MIT License", "MIT licence", "MIT", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction",
        ),
    ),
    "Apache": LicenceFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache-2.0",
            "Apache Software License",
            "Apache 2 licence",
        ),
        (
            "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
            "compliance with the License",
        ),
    ),
    "BSD": LicenceFamily(
        (
            "BSD License",
            "BSD licence",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "BSD-style license",
            "New BSD License",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
        ),
    ),
    "ISC": LicenceFamily(
        ("ISC License", "ISC licence", "ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted",
        ),
    ),
    "MPL": LicenceFamily(
        (
            "Mozilla Public License",
            "Mozilla Public License, version 2.0",
            "MPL-2.0",
            "MPL 1.1",
        ),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ),
    ),
    "GPL": _gnu_family("General Public License", "GPL", "2", "3"),
    "LGPL": _gnu_family("Lesser General Public License", "LGPL", "2.1", "3"),
    "AGPL": _gnu_family("Affero General Public License", "AGPL", "3"),
    "CC-BY": _creative_commons_family(("BY", "Attribution")),
    "CC-BY-SA": _creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "CC-BY-ND": _creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-NC": _creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenceFamily(
        ("CC0", "CC0 1.0 Universal", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain",
            "This work is dedicated to the public domain",
        ),
    ),
    "proprietary": LicenceFamily(
        ("proprietary license", "commercial license"),
        (
            "All rights reserved",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
            "No part of this publication may be reproduced without prior written permission",
        ),
    ),
}

# Statements that a work is released under a named licence.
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
    "Copyright (c) the authors. All rights reserved. Published under the {}.",
)

# Boilerplate that commonly surrounds a notice.
NOTICE_TEMPLATES = (
    "{}.",
    "Copyright (c) 2020 the authors. {}.",
    "© 1999 Example Ltd. {}.",
    "{}. See the file COPYING for details.",
    "{}. Contact us for more information.",
    "Home | About | Terms of use | {}",
    "{}. It comes without any warranty.",
    "This file is part of a larger project. {}.",
)

# Names that fit a grant template but belong to no known family.
OTHER_LICENCE_NAMES = (
    "Eclipse Public License",
    "Artistic License 2.0",
    "Open Government Licence",
    "GNU Free Documentation License",
    "same terms as the original",
    "laws of the state",
    "supervision of a doctor",
)

# Sentences that use licence vocabulary but don't grant a licence.
HARD_NEGATIVES = (
    "She studied physics at MIT and later taught there",
    "Er kam mit dem Zug und ging mit ihr nach Hause",
    "The Apache web server writes its log once a day",
    "The Apache people live in the south-west",
    "You need a driving license to rent a car",
    "The museum is open to the general public",
    "The gnu is a large antelope",
    "BSD is a family of operating systems",
    "Mozilla makes a web browser",
    "Please cc me by Friday",
    "All seats are reserved, and all passengers have rights",
    "The House of Commons debated creative industries",
    "Version 2.0 was released under great pressure",
    "Permission was granted to build the bridge free of charge",
    "The software has a public interface for each domain",
)


def labelled_examples() -> list[tuple[str, str]]:
    """Return (paragraph, family) pairs: each name in each grant template, and each notice in each notice template."""
    families = FAMILIES | {UNKNOWN: LicenceFamily(OTHER_LICENCE_NAMES, HARD_NEGATIVES)}
    return [
        (template.format(text), name)
        for name, family in families.items()
        for templates, texts in (
            (GRANT_TEMPLATES, family.names),
            (NOTICE_TEMPLATES, family.notices),
        )
        for template in templates
        for text in texts
    ]
