"""Wordings of common licences and licence notices.

``[...]`` may be left out, ``{a|b}`` is one of the wordings given, and ``{m-n}``
stands for m to n words of any kind. Case, punctuation and white space don't count.
"""

_WARRANTY = """
    {0-8} is provided {by the copyright holders and contributors|by the copyright holder and contributors
    |by the author and contributors|by the author|by the regents and contributors} as is and any express or implied
    warranties including but not limited to the implied warranties of merchantability and fitness for a particular
    purpose are disclaimed in no event shall {1-8} be liable for any direct indirect incidental special exemplary or
    consequential damages including but not limited to procurement of substitute goods or services loss of use data or
    profits or business interruption however caused and on any theory of liability whether in contract strict liability
    or tort including negligence or otherwise arising in any way out of the use of this software even if advised of the
    possibility of such damage
"""

_BSD_START = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: [1.] Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. [2.] Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""

#: Label and wording. Labels are the lower-case identifiers by which licences are commonly listed.
TEMPLATES = [
    ("mit", "{licensed|released|distributed|available|published} under [the terms of] the MIT License"),
    (
        "mit",
        """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice [(including the next paragraph)] shall be included in all copies or
        substantial portions of the Software. The Software is provided "as is", without warranty of any kind, express or
        implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and
        noninfringement. In no event shall {1-8} be liable for any claim, damages or other liability, whether in an
        action of contract, tort or otherwise, arising from, out of or in connection with the Software or the use or
        other dealings in the Software.
        """,
    ),
    (
        "isc",
        """
        Permission to use, copy, modify, {and|and/or} distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        """,
    ),
    ("bsd-2-clause", _BSD_START + "This software" + _WARRANTY),
    (
        "bsd-3-clause",
        _BSD_START
        + """
        [3.] Neither the {name|names} of {1-12} nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission. This software
        """
        + _WARRANTY,
    ),
    (
        "apache-2.0",
        "{licensed|released|distributed|available|published} under [the terms of] the Apache License[,] [Version] 2.0",
    ),
    (
        "gpl-3.0",
        "{licensed|released|distributed|available|published} under [the terms of] the GNU General Public License[,] {version 3|v3}",
    ),
    (
        "gpl-3.0-or-later",
        """
        is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as
        published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version
        """,
    ),
    (
        "gpl-2.0-or-later",
        """
        is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as
        published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version
        """,
    ),
    (
        "cc-by-4.0",
        "{licensed|released|available|published} under [a|the] {CC BY|Creative Commons Attribution} 4.0 [International] [License]",
    ),
    (
        "cc-by-nc-4.0",
        """
        {licensed|released|available|published} under [a|the] {CC BY-NC|Creative Commons Attribution-NonCommercial} 4.0
        [International] [License]
        """,
    ),
]
