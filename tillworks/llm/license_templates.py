"""Templates for common license names and standard notices, as (label, text) pairs.

Braces mark key phrases, which must match exactly. The remaining words may vary.
"""

# License names that match regardless of the surrounding text.
BASE_NAMES = (
    ("gpl", "{GNU General Public License}"),
    ("apache", "{Apache License}"),
    ("cc-by", "{CC BY}"),
    ("mit", "{MIT License}"),
)

FURTHER_NAMES = (
    ("agpl", "{GNU Affero General Public License}"),
    ("lgpl", "{GNU Lesser General Public License}"),
    ("lgpl", "{GNU Library General Public License}"),
    ("gfdl", "{GNU Free Documentation License}"),
    ("mpl", "{Mozilla Public License}"),
    ("epl", "{Eclipse Public License}"),
    ("bsd", "{BSD License}"),
    ("isc", "{ISC License}"),
    ("boost", "{Boost Software License}"),
    ("cc-by", "{Creative Commons Attribution}"),
    ("cc-by-nc", "{CC BY-NC}"),
    ("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    ("cc-by-nd", "{CC BY-ND}"),
    ("cc-by-sa", "{CC BY-SA}"),
    ("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    ("cc0", "{CC0 1.0}"),
    ("all-rights-reserved", "{All rights reserved}"),
    ("apache", "{SPDX-License-Identifier: Apache}"),
    ("bsd", "{SPDX-License-Identifier: BSD}"),
    ("gpl", "{SPDX-License-Identifier: GPL}"),
    ("lgpl", "{SPDX-License-Identifier: LGPL}"),
    ("mit", "{SPDX-License-Identifier: MIT}"),
    ("mpl", "{SPDX-License-Identifier: MPL}"),
)

NOTICES = (
    (
        "mit",
        "Permission is hereby granted, {free of charge}, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "{without restriction}, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "bsd",
        "Redistribution and use in {source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "{with or without fee} {is hereby granted}, provided that the above copyright notice and "
        "this permission notice appear in all copies",
    ),
    (
        "zlib",
        "{Permission is granted} to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and {redistribute it freely}",
    ),
    (
        "unlicense",
        "This is {free and unencumbered} software released into the {public domain}",
    ),
    (
        "gpl",
        "This program is {free software}: you can redistribute it and/or modify it under the terms "
        "of the {GNU GPL} as published by the Free Software Foundation",
    ),
)

TEMPLATES = BASE_NAMES + FURTHER_NAMES + NOTICES
