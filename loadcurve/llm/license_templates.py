"""Text templates matched by the licence scanner."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A labelled text and the minimum similarity for a match (1 - word edits / word count)."""

    label: str
    text: str
    min_similarity: float = 1.0


# Names of the most common licence families, matched exactly.
FAMILY_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Names of other licences and restrictions, matched exactly.
OTHER_NAMES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0"),
    Template("cc0", "CC0 License"),
    Template("cc0", "under CC0"),
    Template("cc0", "Creative Commons CC0"),
    Template("cc0", "Creative Commons Zero"),
    Template("bsd", "BSD License"),
    Template("bsd", "BSD 2-Clause"),
    Template("bsd", "BSD 3-Clause"),
    Template("all-rights-reserved", "All rights reserved"),
)

# Long-form Creative Commons restrictions, which would otherwise be reported as plain "cc-by".
RESTRICTIONS = (
    Template("cc-by-nc", "Attribution-NonCommercial"),
    Template("cc-by-nc", "Attribution Non-Commercial"),
    Template("cc-by-nd", "Attribution-NoDerivatives"),
    Template("cc-by-nd", "Attribution-NoDerivs"),
    Template("cc-by-nd", "Attribution No Derivatives"),
    Template("cc-by-nd", "Attribution No Derivative Works"),
    Template("cc-by-sa", "Attribution-ShareAlike"),
    Template("cc-by-sa", "Attribution Share Alike"),
    Template("cc-by-nc-nd", "CC BY-NC-ND"),
    Template("cc-by-nc-nd", "NonCommercial-NoDerivatives"),
    Template("cc-by-nc-nd", "NonCommercial-NoDerivs"),
    Template("cc-by-nc-nd", "Non-Commercial No Derivatives"),
    Template("cc-by-nc-nd", "Noncommercial No Derivative Works"),
    Template("cc-by-nc-sa", "CC BY-NC-SA"),
    Template("cc-by-nc-sa", "NonCommercial-ShareAlike"),
    Template("cc-by-nc-sa", "Non-Commercial Share Alike"),
    Template("cc-by-nc-sa", "Noncommercial Share Alike"),
)

# SPDX identifier prefixes, each labelled with its lowercased family name.
SPDX_TAGS = tuple(
    Template(family.lower(), f"SPDX-License-Identifier: {family}")
    for family in "AGPL Apache BSD CC0 EPL GFDL GPL ISC LGPL MIT MPL Unlicense".split()
)

# Opening sentences of standard licence notices, fuzzy-matched because they are often reworded.
NOTICES = (
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
        0.75,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
        0.75,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        0.75,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        0.75,
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        0.75,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software",
        0.75,
    ),
)

TEMPLATES = FAMILY_NAMES + OTHER_NAMES + RESTRICTIONS + SPDX_TAGS + NOTICES
