"""Text templates for licence detection. Phrases in braces must match word for word."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice and its `label`. The text has at least one required phrase in braces."""

    label: str
    text: str


# Unversioned names of the most common licence families.
FAMILY_NAMES = (
    Template("gpl", "{GNU General Public License}"),
    Template("apache", "{Apache License}"),
    Template("cc-by", "{CC BY}"),
    Template("mit", "{MIT License}"),
)

# Names with a version or variant, and the standard notices published by licence stewards.
NOTICES = (
    Template("gpl-2.0", "{GNU General Public License}, {version 2}"),
    Template("gpl-3.0", "{GNU General Public License}, {version 3}"),
    *(
        Template(
            f"gpl-{version}.0",
            "This program is free software: you can redistribute it and/or modify it under the"
            " terms of the {GNU General Public License} as published by the Free Software"
            f" Foundation, either {{version {version}}} of the License",
        )
        for version in (2, 3)
    ),
    Template("lgpl", "{GNU Lesser General Public License}"),
    Template("agpl", "{GNU Affero General Public License}"),
    Template("gfdl", "{GNU Free Documentation License}"),
    Template("apache-2.0", "{Apache License}, {Version 2.0}"),
    Template("mpl", "{Mozilla Public License}"),
    Template("epl", "{Eclipse Public License}"),
    Template("cc-by", "{Creative Commons Attribution}"),
    Template("cc-by-nc", "{CC BY-NC}"),
    Template("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    Template("cc-by-nd", "{CC BY-ND}"),
    Template("cc-by-nd", "{Creative Commons Attribution-NoDerivatives}"),
    Template("cc-by-sa", "{CC BY-SA}"),
    Template("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    Template("cc0", "{CC0 1.0}"),
    Template(
        "mit",
        "{Permission is hereby granted}, {free of charge}, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " {without restriction}, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "bsd",
        "{Redistribution and use} in source and binary forms, {with or without modification},"
        " {are permitted} provided that the following conditions are met: Redistributions of"
        " source code must retain the above copyright notice, this list of conditions and the"
        " following disclaimer.",
    ),
    Template(
        "isc",
        "{Permission to use}, copy, modify, and/or distribute this software for any purpose"
        " {with or without fee} is {hereby granted}, provided that the above copyright notice and"
        " this permission notice appear in all copies.",
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered} software released into the {public domain}.",
    ),
    Template("all-rights-reserved", "{All rights reserved}"),
)

TEMPLATES = FAMILY_NAMES + NOTICES
