"""Wording by which texts state their licence, by SPDX identifier."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_3 = _BSD_2 + """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means."""
_CC0 = """To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."""
_BOOST = """Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at
https://www.boost.org/LICENSE_1_0.txt)"""
_EPL = """This program and the accompanying materials are made available under the terms of the Eclipse Public License {} which
is available at"""


def _gnu(name: str, kind: str, version: str, date: str) -> tuple[tuple[str, str], ...]:
    """A GNU licence's notices: for files of programs and of libraries, in short, and the heading of its full text."""
    title = f"GNU {kind}General Public License"
    by = "as published by the Free Software Foundation, either version"
    return (
        *((name, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {title} {by} {version} of the License, or (at your option) any later version.") for work in ("program", "library")),
        (name, f"Licensed under the {title}, version {version}."),
        (name, f"{title} Version {version}, {date} Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."),
    )


def _creative_commons(short: str, long: str) -> tuple[tuple[str, str], ...]:
    """A Creative Commons licence's notices in its versions still in use."""
    return tuple(x for version, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.0", "Generic")) for x in (
        (f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {long} {version} {scope} License."),
        (f"CC-{short}-{version}", f"Licensed under CC {short} {version}.")))


_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

#: Licence and notice; a licence may have several.
NOTICES = (
    ("MIT", _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("BSD", _BSD),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", _BSD_3),
    *_gnu("GPL-3.0", "", "3", "29 June 2007"),
    *_gnu("GPL-2.0", "", "2", "June 1991"),
    *_gnu("LGPL-3.0", "Lesser ", "3", "29 June 2007"),
    *_gnu("LGPL-2.1", "Lesser ", "2.1", "February 1999"),
    *_gnu("LGPL-2.0", "Library ", "2", "June 1991"),
    *_gnu("AGPL-3.0", "Affero ", "3", "19 November 2007"),
    ("ISC", _ISC),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software."),
    ("Unlicense", _UNLICENSE),
    ("CC0-1.0", _CC0),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("BSL-1.0", _BOOST),
    ("EPL-2.0", _EPL.format("2.0")),
    ("EPL-1.0", _EPL.format("v1.0")),
    *_creative_commons("BY", "Attribution"),
    *_creative_commons("BY-SA", "Attribution-ShareAlike"),
    *_creative_commons("BY-NC", "Attribution-NonCommercial"),
    *_creative_commons("BY-ND", "Attribution-NoDerivatives"),
    *_creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
