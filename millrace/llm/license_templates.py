"""Text templates for common licenses, labeled with their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license notice.

    Attributes:
        terms: Words that distinguish the text from similar licenses. A match must contain them all.
    """

    license: str
    text: str
    terms: str = ""


# License aliases used in one-line notices.
LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "CC0-1.0": ["CC0 1.0"],
    "Unlicense": ["Unlicense"],
}
# GNU licenses as (abbreviation, name, version, date).
GNU_LICENSES = [
    ("GPL", "GNU General Public License", "2.0", "June 1991"),
    ("GPL", "GNU General Public License", "3.0", "29 June 2007"),
    ("LGPL", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL", "GNU Lesser General Public License", "3.0", "29 June 2007"),
    ("AGPL", "GNU Affero General Public License", "3.0", "19 November 2007"),
]
# Creative Commons conditions, the licenses that combine them, and the supported versions.
CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
CC_VERSIONS = ["3.0", "4.0"]

# Grant clauses from the official license texts.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""
APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
MOZILLA_GRANT = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""
UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)
GNU_GRANT = """is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""


def standard_templates() -> list[LicenseTemplate]:
    """Build title, grant clause, one-line notice and SPDX tag templates for common licenses."""
    aliases_by_id = dict(LICENSE_NAMES)
    templates = [
        LicenseTemplate(
            "MIT", MIT_GRANT, "free without restriction modify distribute sell"
        ),
        LicenseTemplate("ISC", ISC_GRANT, "modify distribute any purpose provided"),
        LicenseTemplate("Apache-2.0", APACHE_GRANT, "Apache 2.0"),
        LicenseTemplate(
            "Apache-2.0", "Apache License Version 2.0, January 2004", "Apache 2.0 2004"
        ),
        LicenseTemplate("BSD-2-Clause", BSD_GRANT, "permitted retain reproduce"),
        LicenseTemplate(
            "BSD-3-Clause",
            f"{BSD_GRANT} {BSD_THIRD_CLAUSE}",
            "permitted retain endorse",
        ),
        LicenseTemplate("MPL-2.0", MOZILLA_GRANT, "Mozilla 2.0"),
        LicenseTemplate("Unlicense", UNLICENSE_GRANT, "unencumbered public domain"),
        LicenseTemplate(
            "LicenseRef-All-Rights-Reserved",
            "All rights reserved.",
            "all rights reserved",
        ),
    ]
    for abbreviation, name, version, date in GNU_LICENSES:
        spdx_id = f"{abbreviation}-{version}"
        aliases_by_id[spdx_id] = [
            f"{name}, version {version}",
            f"{abbreviation} v{version}",
            spdx_id,
        ]
        grant = GNU_GRANT.format(name=name, version=version)
        title = f"{name} Version {version}, {date}"
        templates.append(LicenseTemplate(spdx_id, grant, f"{name} {version}"))
        templates.append(LicenseTemplate(spdx_id, title, title))
    for abbreviation in CC_LICENSES:
        name = "-".join(
            CC_CONDITIONS[condition] for condition in abbreviation.split("-")
        )
        for version in CC_VERSIONS:
            spdx_id = f"CC-{abbreviation}-{version}"
            aliases_by_id[spdx_id] = [spdx_id, f"Creative Commons {name} {version}"]
    for spdx_id, aliases in aliases_by_id.items():
        tag = f"SPDX-License-Identifier: {spdx_id}"
        templates.append(LicenseTemplate(spdx_id, tag, tag))
        for name in aliases:
            templates.append(
                LicenseTemplate(spdx_id, f"licensed under the {name}", f"under {name}")
            )
    return templates
