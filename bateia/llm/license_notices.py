"""Notice templates for license detection, keyed by SPDX identifier where one exists.

Braces mark required words, such as a version number, that distinguish a license from similar ones. A match must
contain every shingle that overlaps them. An identifier without a version means the text does not specify one.
"""

from collections.abc import Iterator
from itertools import product

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met"
)
_BSD_MATERIALS = "the following disclaimer in the documentation and/or other materials provided with the"
_ANY_PURPOSE = "distribute this software for any purpose with or without fee is hereby"
_IN_ALL_COPIES = (
    "that the above copyright notice and this permission notice appear in all copies"
)

# Excerpts from license texts and standard notices.
_NOTICE_TEMPLATES = {
    "Apache-2.0": [
        'Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to {deal} in the Software without restriction',
    ],
    "BSD": [_BSD],
    "BSD-2-Clause": [
        f"{_BSD_MATERIALS} distribution. {{THIS}} SOFTWARE IS PROVIDED BY",
        "Simplified BSD License",
    ],
    "BSD-3-Clause": [
        "be used to endorse or promote products derived from this software without specific prior written permission. "
        "{THIS} SOFTWARE IS PROVIDED BY",
        "New BSD License",
        "Modified BSD License",
    ],
    "BSD-4-Clause": [
        "All advertising materials mentioning features or use of this software must display the following",
    ],
    "ISC": [f"{_ANY_PURPOSE} granted, {{provided}} {_IN_ALL_COPIES}"],
    "0BSD": [f'{_ANY_PURPOSE} granted. {{THE}} SOFTWARE IS PROVIDED "AS IS"'],
    "BSL-1.0": [
        "to any person or {organization} obtaining a copy of the software and accompanying documentation covered by "
        "this license",
    ],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. {2.0}. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ],
    "Artistic-1.0": [
        "The intent of this document is to state the conditions under which a Package may be copied, such that the "
        "Copyright Holder maintains some semblance of artistic control over the development of the package",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain",
        "The Unlicense",
    ],
    "All-Rights-Reserved": [
        "All rights reserved",
        "Todos os direitos reservados",
        "Todos los derechos reservados",
        "Tous droits réservés",
        "Alle Rechte vorbehalten",
    ],
}
# Unversioned licenses, followed by license families with their titles and versions.
_UNVERSIONED = ("MIT", "ISC", "BSD", "0BSD", "Zlib", "Unlicense", "WTFPL")
_GNU = {
    "GPL": (["GNU General Public License"], "1.0 2.0 3.0"),
    "LGPL": (
        ["GNU Lesser General Public License", "GNU Library General Public License"],
        "2.0 2.1 3.0",
    ),
    "AGPL": (["GNU Affero General Public License"], "3.0"),
}
_FAMILIES = _GNU | {
    "GFDL": (["GNU Free Documentation License"], "1.1 1.2 1.3"),
    "Apache": (["Apache License", "Apache Software License"], "1.0 1.1 2.0"),
    "MPL": (["Mozilla Public License"], "1.0 1.1 2.0"),
    "EPL": (["Eclipse Public License"], "1.0 2.0"),
    "CDDL": (["Common Development and Distribution License"], "1.0 1.1"),
    "EUPL": (["European Union Public Licence"], "1.1 1.2"),
    "Artistic": (["Artistic License"], "1.0 2.0"),
    "BSL": (["Boost Software License"], "1.0"),
    "PSF": (["Python Software Foundation License"], "2.0"),
    "OFL": (["SIL Open Font License"], "1.0 1.1"),
    "ODbL": (["Open Database License"], "1.0"),
    "CC0": (["Creative Commons Zero"], "1.0"),
}
# These are also a web server and an English idiom, so they match only in an explicit licensing context.
_SERVER, _IDIOM = "Apache", "Artistic License"
_CREATIVE_COMMONS = {
    "BY": ["Attribution"],
    "NC": ["NonCommercial", "Non Commercial"],
    "ND": ["NoDerivatives", "NoDerivs", "No Derivative Works"],
    "SA": ["ShareAlike", "Share Alike"],
}


def build_standard_notices() -> list[tuple[str, str]]:
    """Return all built-in (license ID, notice template) pairs."""
    notices = [
        (license_id, template)
        for license_id, templates in _NOTICE_TEMPLATES.items()
        for template in templates
    ]
    aliases = [
        *_generate_unversioned_names(),
        *_generate_family_names(),
        *_generate_creative_commons_names(),
    ]
    return [
        *notices,
        *_generate_gnu_grants(),
        *((license_id, f"{{{alias}}}") for license_id, alias in dict.fromkeys(aliases)),
    ]


def _generate_unversioned_names() -> Iterator[tuple[str, str]]:
    for license_id in _UNVERSIONED:
        yield from (
            (license_id, phrase) for phrase in _generate_license_phrases(license_id)
        )
    for clauses in "234":
        yield from (
            (f"BSD-{clauses}-Clause", alias)
            for alias in (f"BSD {clauses}-Clause", f"{clauses}-Clause BSD")
        )


def _generate_family_names() -> Iterator[tuple[str, str]]:
    for family, (titles, versions) in _FAMILIES.items():
        yield from (
            (family, f"under the {title}" if title == _IDIOM else title)
            for title in titles
        )
        for license_id, version in _generate_version_variants(family, versions):
            for title, prefix in product([family, *titles], ["", "v", "version "]):
                alias = f"{title} {prefix}{version}"
                yield from (
                    (license_id, phrase)
                    for phrase in (
                        _generate_license_phrases(alias)
                        if title == _SERVER
                        else [alias]
                    )
                )
            yield from (
                (license_id, f"version {version} of the {title}") for title in titles
            )


def _generate_creative_commons_names() -> Iterator[tuple[str, str]]:
    for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        full_names = [
            " ".join(words)
            for words in product(*map(_CREATIVE_COMMONS.get, code.split("-")))
        ]
        titles = [
            f"creativecommons.org/licenses/{code}",
            *(f"Creative Commons {name}" for name in full_names),
        ]
        yield from (
            (f"CC-{code}", title)
            for title in (*titles, f"under CC {code}" if code == "BY" else f"CC {code}")
        )
        for title, version in product(
            [f"CC {code}", *titles], ["1.0", "2.0", "2.5", "3.0", "4.0"]
        ):
            yield f"CC-{code}-{version}", f"{title} {version}"


def _generate_gnu_grants() -> Iterator[tuple[str, str]]:
    for family, (titles, versions) in _GNU.items():
        for title, (license_id, version), prefix in product(
            titles, _generate_version_variants(family, versions), ["either ", ""]
        ):
            yield license_id, f"{{{title}}} as published by the Free Software Foundation, {prefix}version {{{version}}}"


def _generate_version_variants(family: str, versions: str) -> Iterator[tuple[str, str]]:
    for version in versions.split():
        yield from (
            (f"{family}-{version}", variant)
            for variant in dict.fromkeys([version, version.removesuffix(".0")])
        )


def _generate_license_phrases(name: str) -> list[str]:
    return [
        f"{name} License",
        f"{name} Licence",
        f"{name}-licensed",
        f"License: {name}",
        f"License-Identifier: {name}",
    ]
