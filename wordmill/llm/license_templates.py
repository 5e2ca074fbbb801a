"""Templates for the published text of common licenses, using the markup described in :mod:`wordmill.llm.licenses`."""

from typing import NamedTuple

NAME, NOTICE, TEXT = "name", "notice", "text"


class LicenseTemplate(NamedTuple):
    """A license template. ``kind`` indicates whether it matches a license name, a license notice or the full text."""

    label: str
    kind: str
    markup: str


def optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def variable(name: str, match: str = ".+") -> str:
    return f'<<var;name="{name}";match="{match}">>'


NAME_TEMPLATES = (
    LicenseTemplate("gpl", NAME, "GNU General Public License"),
    LicenseTemplate("apache", NAME, "Apache License"),
    LicenseTemplate("cc-by", NAME, "CC BY"),
    LicenseTemplate("mit", NAME, "MIT License"),
)

_WORK_VARIABLE = variable(
    "work", "work|software|program|project|library|file|code|document|article|content"
)
_LICENSED_UNDER_CLAUSE = f"""{optional(f"This {_WORK_VARIABLE} is")} {variable("verb", "licensed|released|distributed|published|available")}
    under {optional("the terms of")} {variable("article", "the|a|")}"""
_VERSION_VARIABLE = variable("version", "version|v|")


def _build_gpl_notices(version: int) -> tuple[LicenseTemplate, ...]:
    short_notice = f"{_LICENSED_UNDER_CLAUSE} GNU General Public License, {variable('version', f'version {version}|v{version}')}"
    header = f"""{optional(f"This {_WORK_VARIABLE}")} is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, {optional("either")}
        version {version} {optional("of the License")} {optional("or (at your option) any later version")}."""
    return tuple(
        LicenseTemplate(f"gpl-{version}.0", NOTICE, markup)
        for markup in (short_notice, header)
    )


def _build_creative_commons_notice(code: str, title: str) -> LicenseTemplate:
    name = variable("name", f"CC {code}|Creative Commons {title}")
    return LicenseTemplate(
        f"cc-{code}-4.0",
        NOTICE,
        f"{_LICENSED_UNDER_CLAUSE} {name} 4.0 {optional('International')} {optional('License')}",
    )


NOTICE_TEMPLATES = (
    LicenseTemplate("all-rights-reserved", NOTICE, "All rights reserved."),
    LicenseTemplate(
        "mit-notice",
        NOTICE,
        f"{_LICENSED_UNDER_CLAUSE} MIT {variable('spelling', 'License|Licence')}.",
    ),
    LicenseTemplate(
        "apache-2.0",
        NOTICE,
        f"""{_LICENSED_UNDER_CLAUSE} Apache License, {_VERSION_VARIABLE} 2.0 {optional('(the "License")')}
        {optional("you may not use this file except in compliance with the License")}.""",
    ),
    LicenseTemplate(
        "mpl-2.0",
        NOTICE,
        f"This Source Code Form is subject to the terms of the Mozilla Public License, {_VERSION_VARIABLE} 2.0.",
    ),
    *_build_gpl_notices(2),
    *_build_gpl_notices(3),
    _build_creative_commons_notice("by", "Attribution"),
    _build_creative_commons_notice("by-sa", "Attribution-ShareAlike"),
    _build_creative_commons_notice("by-nd", "Attribution-NoDerivatives"),
    _build_creative_commons_notice("by-nc", "Attribution-NonCommercial"),
    _build_creative_commons_notice("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    _build_creative_commons_notice(
        "by-nc-nd", "Attribution-NonCommercial-NoDerivatives"
    ),
    LicenseTemplate(
        "unlicense",
        NOTICE,
        "This is free and unencumbered software released into the public domain.",
    ),
)

_COPYRIGHT = optional(f"Copyright {variable('holder')}")

_MIT = f"""{optional("MIT License")} {_COPYRIGHT}
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice {optional("(including the next paragraph)")} shall be
    included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
    THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    {variable("spelling", "NONINFRINGEMENT|NON-INFRINGEMENT")}. IN NO EVENT SHALL {variable("holder")} BE LIABLE FOR
    ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF
    OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""{optional("ISC License")} {_COPYRIGHT}
    Permission to use, copy, modify, and{optional("/or")} distribute this software for any purpose with or without fee
    is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND {variable("holder")} {variable("verb", "DISCLAIMS|DISCLAIM")} ALL WARRANTIES
    WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
    {variable("holder")} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
    WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
    TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = f"""{_COPYRIGHT}
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met:
    {optional("1.")} Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer.
    {optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this list of conditions
    and the following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = f"""{optional("3.")} Neither the name of {variable("holder")} nor the names of its contributors may
    be used to endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = f"""THIS SOFTWARE IS PROVIDED BY {variable("holder")} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL {variable("holder")} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
    LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
    CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
    SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

TEXTS = (
    LicenseTemplate("mit-text", TEXT, _MIT),
    LicenseTemplate("isc", TEXT, _ISC),
    LicenseTemplate("bsd-2-clause", TEXT, f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    LicenseTemplate(
        "bsd-3-clause", TEXT, f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"
    ),
)

STANDARD_TEMPLATES = (*NAME_TEMPLATES, *NOTICE_TEMPLATES, *TEXTS)
