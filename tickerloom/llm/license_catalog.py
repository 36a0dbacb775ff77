"""The default catalog for licence scans, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Phrases that precede the licence name in a one-line notice.
_SUBJECTS = ("", "This work is", "This file is", "This project is", "This software is")
_GRANTS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "the", "a")

# Common aliases for licences outside the versioned families below.
_NAMES = {
    "0BSD": ("Zero-Clause BSD License",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("3-Clause BSD License", "New BSD License"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "ISC": (),
    "MIT": ("MIT License (MIT)",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": (),
    "Zlib": (),
}
_GNU_FAMILY = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}
_CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# Opening paragraphs of standard file headers, plus the all-rights-reserved notice.
_STATEMENTS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/."
    ),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}
_GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the "
    "{name} as published by the Free Software Foundation, either version {version} of the License, "
    "or (at your option) any later version."
)

# Digests of the published texts of long licences, as computed by the scan.
_LONG_LICENSE_DIGESTS = {
    "Apache-2.0": "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8",
    "Artistic-1.0-Perl": "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    "CC0-1.0": "c61063825d06577bee1bbffaf864a7cb3636db3bb42b09c37fcbea6ed0da3572",
    "GFDL-1.2": "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9",
    "GFDL-1.3": "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
    "GPL-1.0": "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8",
    "GPL-2.0": "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
    "GPL-3.0": "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6",
    "LGPL-2.0": "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
    "LGPL-2.1": "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    "LGPL-3.0": "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    "MPL-1.1": "05473efb1d4b0d464200a7cc735a72d8cee99d3e146f1152d2b9007e1343b8cf",
    "MPL-2.0": "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723",
}
# Digests of the same texts up to "END OF TERMS AND CONDITIONS", without the how-to-apply appendix.
_TERMS_ONLY_DIGESTS = {
    "Apache-2.0": "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a",
    "GPL-1.0": "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b",
    "GPL-2.0": "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
    "GPL-3.0": "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0",
    "LGPL-2.0": "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
    "LGPL-2.1": "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
}


def standard_licenses(spark: SparkSession) -> DataFrame:
    """Return the default catalog: rows of ``license_id`` with a ``text`` or ``digest`` to match.

    Short licences, file headers and notices are listed by text, and long licences by digest. To
    extend the catalog, union it with your own rows, such as the files of the SPDX licence list.
    """
    rows = [(license_id, text, None) for license_id, text in _iter_license_texts()]
    for digests in (_LONG_LICENSE_DIGESTS, _TERMS_ONLY_DIGESTS):
        rows += [(license_id, None, digest) for license_id, digest in digests.items()]
    return spark.createDataFrame(
        pa.table(dict(zip(("license_id", "text", "digest"), zip(*rows))))
    )


def _iter_license_texts() -> Iterator[tuple[str, str]]:
    folder = files(__package__).joinpath("license_texts")
    license_texts = {
        file.name.removesuffix(".txt"): file.read_text() for file in folder.iterdir()
    }
    yield from license_texts.items()
    yield from _STATEMENTS.items()
    for license_id, aliases in _iter_license_names():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for name in (license_id, f"{license_id} License", *aliases):
            yield license_id, f"License: {name}"
            for prefix in product(_SUBJECTS, _GRANTS, _ARTICLES):
                yield license_id, " ".join([*prefix, name])
            if license_id in license_texts:
                for title in (name, f"The {name}"):
                    yield license_id, f"{title}\n{license_texts[license_id]}"
    for family, (name, versions) in _GNU_FAMILY.items():
        for version, work_type in product(versions, ("program", "library")):
            header = _GNU_HEADER.format(
                work=work_type, name=name, version=version.removesuffix(".0")
            )
            yield f"{family}-{version}-or-later", header


def _iter_license_names() -> Iterator[tuple[str, tuple[str, ...]]]:
    yield from _NAMES.items()
    for family, (name, versions) in _GNU_FAMILY.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            aliases = (
                f"{name}, version {short_version}",
                f"{name} v{version}",
                f"{family}v{short_version}",
            )
            yield f"{family}-{version}", aliases
            for suffix in ("only", "or-later"):
                yield f"{family}-{version}-{suffix}", (f"{aliases[0]} {suffix}",)
    for code, terms in _CC_TERMS.items():
        for version, jurisdiction in _CC_VERSIONS.items():
            title = f"Creative Commons {terms} {version}"
            yield f"CC-{code}-{version}", (
                f"{title} License",
                f"{title} {jurisdiction} License",
            )
