"""Templates for the licence names and standard notices that the licence scan detects."""

import re
from dataclasses import dataclass

# Words consist of digits, lower-case ASCII letters and non-ASCII characters; everything else is a separator.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence's text, with the key phrases that must appear verbatim in [square brackets].

    A match may extend by ``slack`` words on either side, for example to allow for a copyright holder's name.
    """

    label: str
    text: str
    slack: int = 0

    def parse(self) -> tuple[list[str], list[range]]:
        """Return the template's words and the word positions of each key phrase."""
        words, phrases = [], []
        for i, segment in enumerate(
            re.split(r"[\[\]]", self.text.encode().lower().decode())
        ):
            segment_words = [word for word in re.split(SEPARATOR, segment) if word]
            if i % 2 and segment_words:
                phrases.append(range(len(words), len(words) + len(segment_words)))
            words += segment_words
        if not phrases:
            raise ValueError(f"the template for {self.label} has no key phrase")
        return words, phrases


# Phrases that identify a licence family rather than a specific licence.
FAMILY_TEMPLATES = (
    LicenseTemplate("cc-by", "[CC BY]"),
    LicenseTemplate("gpl", "[General Public License]"),
    LicenseTemplate("reserved", "[All rights reserved]"),
)

# Common licence names.
NAME_TEMPLATES = (
    LicenseTemplate("agpl", "[GNU Affero General Public License]"),
    LicenseTemplate("apache-2.0", "[Apache License, Version 2.0]"),
    LicenseTemplate("apache-2.0", "[Apache License 2.0]"),
    LicenseTemplate("artistic", "[Artistic License]"),
    LicenseTemplate("bsd-2-clause", "[BSD 2-Clause]"),
    LicenseTemplate("bsd-3-clause", "[BSD 3-Clause]"),
    LicenseTemplate("bsl-1.0", "[Boost Software License]"),
    LicenseTemplate("cc-by", "[Creative Commons Attribution]"),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]"),
    LicenseTemplate("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    LicenseTemplate("cc0-1.0", "[CC0 1.0]"),
    LicenseTemplate("cddl", "[Common Development and Distribution License]"),
    LicenseTemplate("epl", "[Eclipse Public License]"),
    LicenseTemplate("eupl", "[European Union Public Licence]"),
    LicenseTemplate("gfdl", "[GNU Free Documentation License]"),
    LicenseTemplate("gpl-2.0", "[GNU General Public License], [version 2]", slack=10),
    LicenseTemplate("gpl-3.0", "[GNU General Public License], [version 3]", slack=10),
    LicenseTemplate("lgpl", "[GNU Lesser General Public License]"),
    LicenseTemplate("mit", "[MIT License]"),
    LicenseTemplate("mpl-2.0", "[Mozilla Public License], v. [2.0]", slack=2),
)

# Common SPDX identifiers, which also match their "-only" and "-or-later" variants, and GNU licence short names.
_SPDX_IDS = (
    "0BSD AGPL-3.0 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC0-1.0 CDDL-1.0 EPL-1.0 EPL-2.0 "
    "EUPL-1.2 GPL-2.0 GPL-3.0 ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 MIT MPL-1.1 MPL-2.0 OFL-1.1 Unlicense Zlib"
)
_SHORT_NAME_TO_SPDX = {
    "AGPLv3": "agpl-3.0",
    "GPLv2": "gpl-2.0",
    "GPLv3": "gpl-3.0",
    "LGPLv2.1": "lgpl-2.1",
    "LGPLv3": "lgpl-3.0",
}
IDENTIFIER_TEMPLATES = (
    *(
        LicenseTemplate(name.lower(), f"[SPDX-License-Identifier: {name}]")
        for name in _SPDX_IDS.split()
    ),
    *(
        LicenseTemplate(label, f"[{name}]")
        for name, label in _SHORT_NAME_TO_SPDX.items()
    ),
)

# Grant clauses of licences that are often pasted without the licence name.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
        slack=12,
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or [distribute this software for any purpose] with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        slack=12,
    ),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software [without restriction]",
        slack=12,
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
        slack=4,
    ),
    LicenseTemplate(
        "zlib",
        "[Permission is granted to anyone] to use this software for any purpose, including commercial "
        "applications, and to [alter it and redistribute it freely], subject to the following restrictions",
        slack=12,
    ),
)

TEMPLATES = FAMILY_TEMPLATES + NAME_TEMPLATES + IDENTIFIER_TEMPLATES + NOTICE_TEMPLATES
