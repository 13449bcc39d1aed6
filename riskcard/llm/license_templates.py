"""Templates for common license notices, in the markup used by ``scan_licenses``."""

from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license notice pattern and the label assigned to texts that match it.

    Matching ignores case and punctuation. All other text must match, except in these regions:

    - ``<<beginOptional>>...<<endOptional>>`` is optional and can be nested.
    - ``<<var;name=NAME;match=one|or another>>`` matches any one of the listed phrases.
    - ``<<var;name=NAME;match=.{2,9}>>`` matches any two to nine words.
    """

    name: str
    label: str
    markup: str


# Standalone phrases that match without a surrounding notice.
KEY_PHRASES = (
    Template("cc-by phrase", "cc-by", "cc by"),
    Template("gpl phrase", "gpl", "general public license"),
    Template("reserved phrase", "reserved", "all rights reserved"),
)

_GRANT = "<<var;name=grant;match=available|distributed|licenced|licensed|published|released>> under"
_LICENSE = "<<var;name=license;match=licence|license>>"
_THE = "<<beginOptional>> the <<endOptional>>"
_TERMS = "<<beginOptional>> the terms of <<endOptional>>"
_VERSION = "<<beginOptional>> <<var;name=version;match=v|version>> <<endOptional>>"

# Conditions that Creative Commons licenses add on top of attribution, and their full names.
_CC_CONDITIONS = ("", "-nc", "-nc-nd", "-nc-sa", "-nd", "-sa")
_CC_WORDING = {
    "nc": "NonCommercial|Non-Commercial",
    "nd": "NoDerivatives|NoDerivs|No Derivatives|No Derivative Works",
    "sa": "ShareAlike|Share Alike",
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Maps each GNU license family to the qualifier before "General Public License" and its versions.
_GNU_FAMILIES = {
    "agpl": ("Affero", ("3.0",)),
    "gpl": ("GNU", ("2.0", "3.0")),
    "lgpl": ("Lesser|Library", ("2.0", "2.1", "3.0")),
}

# Additional short identifiers recognized in SPDX tags.
_SPDX_NAMES = (
    "apache-2.0",
    "bsd-2-clause",
    "bsd-3-clause",
    "cc0-1.0",
    "isc",
    "mit",
    "mpl-2.0",
    "unlicense",
)

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: <<var;name=bullet;match=.{0,1}>>
    Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer. <<var;name=bullet;match=.{0,1}>> Redistributions in binary form
    must reproduce the above copyright notice, this list of conditions and the following disclaimer
    in the documentation and/or other materials provided with the distribution."""


def _build_cc_notices(conditions: str) -> Iterator[Template]:
    """Yield templates for each version, plus unversioned ones so that no restriction is missed."""
    conditions_markup = "".join(
        f"<<var;name={code};match={_CC_WORDING[code]}>>"
        for code in conditions.split("-")[1:]
    )
    titles = {
        "code": f"CC BY{conditions}",
        "title": f"Creative Commons Attribution {conditions_markup}",
    }
    grant = (
        f"<<beginOptional>> {_GRANT} <<var;name=article;match=|a|the>> <<endOptional>>"
    )
    for form, title in titles.items():
        if conditions:
            yield Template(f"cc-by{conditions} {form}", f"cc-by{conditions}", title)
        for version in _CC_VERSIONS:
            yield Template(
                f"cc-by{conditions}-{version} {form}",
                f"cc-by{conditions}-{version}",
                f"""{grant} {title} {version}
                <<var;name=scope;match=|Generic|International|Unported>>
                <<beginOptional>> {_LICENSE} <<endOptional>>""",
            )


def _build_gnu_notices(family: str) -> Iterator[Template]:
    qualifier, versions = _GNU_FAMILIES[family]
    title = f"<<var;name=family;match={qualifier}>> General Public {_LICENSE}"
    if family != "gpl":
        title = f"<<beginOptional>> GNU <<endOptional>> {title}"
        yield Template(f"{family} title", family, title)
    for version in versions:
        label = f"{family}-{version}"
        short_version = version.removesuffix(".0")
        yield Template(f"{label} code", label, label)
        # LGPL 2.0 used the older name "Library". Exclude "Lesser" so it does not match "2.1".
        notice_title = title.replace("Lesser|", "") if label == "lgpl-2.0" else title
        yield Template(
            f"{label} notice",
            label,
            f"""<<beginOptional>> {_GRANT} {_TERMS} {_THE} <<endOptional>> {notice_title}
            <<beginOptional>> as published by the Free Software Foundation,
            <<beginOptional>> either <<endOptional>> <<endOptional>>
            <<var;name=version;match=v{short_version}|version {short_version}>>""",
        )


NOTICES = (
    *(
        notice
        for conditions in _CC_CONDITIONS
        for notice in _build_cc_notices(conditions)
    ),
    *(notice for family in _GNU_FAMILIES for notice in _build_gnu_notices(family)),
    *(
        Template(f"{name} tag", name, f"SPDX-License-Identifier: {name}")
        for name in _SPDX_NAMES
    ),
    Template(
        "apache heading", "apache-2.0", f"Apache {_LICENSE} Version 2.0, January 2004"
    ),
    Template(
        "apache notice",
        "apache-2.0",
        f"""{_GRANT} {_TERMS} {_THE} Apache <<beginOptional>> {_LICENSE}, <<endOptional>>
        {_VERSION} 2.0 <<beginOptional>> (the "License"); you may not use this
        <<var;name=work;match=.{{1,3}}>> except in compliance with the License. <<endOptional>>""",
    ),
    Template(
        "bsd 2-clause text",
        "bsd-2-clause",
        _BSD_CONDITIONS
        + ' This software is provided by <<var;name=holder;match=.{1,20}>> "as is"',
    ),
    Template(
        "bsd 3-clause text",
        "bsd-3-clause",
        _BSD_CONDITIONS
        + """ <<var;name=bullet;match=.{0,1}>> Neither the name of <<var;name=holder;match=.{1,20}>>
        nor the names of its contributors may be used to endorse or promote products derived from
        this software without specific prior written permission.""",
    ),
    Template(
        "cc0 notice",
        "cc0-1.0",
        """CC0 1.0 <<beginOptional>> Universal <<endOptional>>
        <<beginOptional>> Public Domain Dedication <<endOptional>>""",
    ),
    Template(
        "isc text",
        "isc",
        """Permission to use, copy, modify, and <<beginOptional>> /or <<endOptional>> distribute
        this software for any purpose with or without fee is hereby granted, provided that the above
        copyright notice and this permission notice appear in all copies.""",
    ),
    Template("mit notice", "mit", f"{_GRANT} {_TERMS} {_THE} MIT {_LICENSE}"),
    Template(
        "mit text",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name=work;match=.{1,12}>>, to deal in the <<var;name=work;match=Materials|Software>>
        without restriction, including <<beginOptional>> without limitation <<endOptional>> the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies""",
    ),
    Template(
        "mozilla notice",
        "mpl-2.0",
        f"""This Source Code Form is subject to the terms of the Mozilla Public {_LICENSE},
        {_VERSION} 2.0.""",
    ),
    Template(
        "unlicense text",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
