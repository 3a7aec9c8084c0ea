"""Text templates for detecting common licences, labelled with their SPDX identifiers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """One text variant of a licence.

    Templates in a `family` are similar, so their overlapping matches are ranked against each other.
    """

    license: str
    family: str
    text: str


# Licence names used in one-line notices: (identifier, family, name).
_LICENSE_NAMES = (
    ("Apache-2.0", "Apache", "the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache", "the Apache License 2.0"),
    ("BSD-2-Clause", "BSD", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD", "the BSD 3-Clause License"),
    ("CC0-1.0", "CC", "CC0 1.0"),
    ("ISC", "ISC", "the ISC License"),
    ("MIT", "MIT", "the MIT License"),
    ("MPL-2.0", "MPL", "the Mozilla Public License 2.0"),
)
# GNU licences: (identifier, name, version).
_GNU = (
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
)
# Creative Commons licence conditions: (abbreviation, full name).
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-SA", "Attribution-ShareAlike"),
)
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
# Licence grant clauses and standard file headers.
_PASSAGES = (
    Template("LicenseRef-all-rights-reserved", "reserved", "All rights reserved"),
    Template("BSD-2-Clause", "BSD", _BSD_CONDITIONS),
    Template("BSD-3-Clause", "BSD", _BSD_CONDITIONS + _BSD_ENDORSEMENT),
    Template(
        "ISC",
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    Template(
        "MIT",
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    Template(
        "MPL-2.0",
        "MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def _notice_templates() -> Iterator[Template]:
    """Yield templates for short licence notices.

    The verb before "under" is omitted, so "licensed", "released" or any other verb can precede it.
    """
    for identifier, family, name in _LICENSE_NAMES:
        yield Template(identifier, family, f"under {name}")
    for identifier, name, version in _GNU:
        yield Template(identifier, "GNU", f"under the {name}, version {version}")
        yield Template(
            identifier,
            "GNU",
            f"under the terms of the {name} as published by the Free Software Foundation,"
            f" either version {version} of the License",
        )
    for abbrev, full_name in _CREATIVE_COMMONS:
        for version in ("3.0", "4.0"):
            yield Template(f"CC-{abbrev}-{version}", "CC", f"CC {abbrev} {version}")
            yield Template(
                f"CC-{abbrev}-{version}",
                "CC",
                f"Creative Commons {full_name} {version}",
            )


def _with_tags(*templates: Template) -> tuple[Template, ...]:
    families = {template.license: template.family for template in templates}
    tag_templates = (
        Template(name, family, f"License-Identifier: {name}")
        for name, family in families.items()
    )
    return (*templates, *tag_templates)


TEMPLATES = _with_tags(*_PASSAGES, *_notice_templates())
