"""Known licences: whole short texts, and the names that notices use for them."""

AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO
THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_HEAD = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
BSD_TAIL = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.\n\n"
           + AS_IS,
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted.\n\n" + AS_IS,
    "BSD-2-Clause": BSD_HEAD + BSD_TAIL,
    "BSD-3-Clause": BSD_HEAD + BSD_NAMES + BSD_TAIL,
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
}

NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"],
}
OPENINGS = ["Licensed under", "This work is licensed under", "This software is licensed under",
            "This file is licensed under", "Released under", "Distributed under", "Available under"]

# Long licences by the SHA-256 of their canonical form: whole and up to the end of the terms, with line breaks as
# published, with a line for each paragraph, and as a single line, where these forms differ.
DIGESTS = {
    "Apache-2.0": [
        "04e64e0427d80fdde16fa8415931bf2c09bc943f13ec322a09df188bf23a3543",
        "ef36af97727268b60fb709836c24580bed9887f649dba6f0fd9ef4b18232fd25",
        "119e2da0e9ec849d113a40405b338c1bbbd2ef9194c22bf2740fa4e195411c40",
    ],
    "Artistic-1.0-Perl": [
        "08f1dc258c8f9e175155356aa1dd0dead8cfdec586bc1bb4c8b1452699a91702",
    ],
    "CC0-1.0": [
        "cccf7894e1b9f4ba9f97728bf0c5baf9e07bc2ac93da7a51556451b1fb2b868e",
    ],
    "GFDL-1.2": [
        "caa240b11251e8d40f3c25dc9aa846c786f8d46b5e59229e8e7204ac9a6358e1",
        "86da1088c8bc7551316e0b9767a9c0071ed28f28432caacd6743196e7062ed2d",
        "6fedbfaadeb6d775fb9eca663fa45079b3ad0b9cca900bfe6a667f9675a995a8",
        "f0e56d16ae14e0e9b2cf7b4ba32e0449844bbc2ca4ac8f40ea5c63951fea2795",
        "87b4cdfa6a519e5c7bbe8e5c5ebb9b207847e2ab7e421d228e59ce5427a2cca3",
        "7bb70ae500f84e3b5649b38867726acb9187bb79bd6ec7e2b682c0e0f417ee99",
    ],
    "GFDL-1.3": [
        "53f9d61a18bffcc1efaccf367bd38b24685d6b289d3a96af00a876ce7f9ca8e0",
        "faf6210b2c24abacaf6cd47a5cf2996e069ecc4f3f941d5ae3bcb65391982ed7",
        "bbaf3d1e8c42b56153fb6f19428dc6abbc43b41dcd3925a909ed30478ed979fe",
        "c15cd9138aba6fdfdd964af7a6392b00359d9088232fedb44216a9f0e4a9291a",
        "3ccef852676661d4ac7f9a77f23d8633c607bd0d7d2a7a772f87a061ef453682",
        "d092918664318bd41ef78adc5dd1b345224aa2f6528faffbbcd0704032f225d1",
    ],
    "GPL-1.0": [
        "062d5636b81ece8abeea617ff358cb510f4b6483536b57d9049727dcc5a61e46",
        "573811d645c8176309df733b30dda3bcf8b1a08402b960dec401c0a97098a444",
        "0854415c904dc63ac0702cf552953c7b8841e4528ee322b4880401123cfd1564",
        "2a7f11d850b1e41bb79c44d1553819b7dde414ca513c1ffbc9ef98edf3f3af0e",
        "a93249c56dca3715e6e9567c4e607ae91782a6b207524ade0f45416d38cacec9",
        "24a682b4c018c6cce170c133702e37ec8ded9e0e90b1dc4fbff2b36aabd415e3",
    ],
    "GPL-2.0": [
        "2ad6582711194ff56e49775a18c48939901a9137aa421b21aed82faed785ba10",
        "96b44a0eb81ddbf8d1c947c27c06d22908eca0464123316e89fa154d12a8f238",
        "28a6ac534e97a0a72d7b05121c481ecd451e9206ad96c09fa623b4fcee5c0bf5",
        "ce88a2a76da6203b1fdad5d182c1c331eab58c8d6d78cfbb5fde7c4ea1a22fd7",
        "a80a6b39d928d8c6e89bfcf5f80d45f0f8e4c12e3182263c4f01283fac98140a",
        "79f39e3acd4fc1eacba01c922580401832d481e43f5cb1cc91800402111537b4",
    ],
    "GPL-3.0": [
        "3ca54b353a5afcee1de5c126a5af10cbe71a4e7a470d6ebf93c7275cff691c29",
        "3128fb6f58ed080e105c2bd263eff838794e5431c1e01d55c6f12e851f0fc7ec",
        "f1ac2827497cdc663c7f36349fc791db4d72702ba74e1c7522947a95b97cdb1f",
        "941183d2b0ea0b20aadc96a7f7acff5f699780fe52f9c0793de10f8ec6cd9fb3",
        "51c55b9f75159048d08fed0f78e31dcb883e28b21a7e4bb35b71180629252aa5",
    ],
    "LGPL-2.0": [
        "26a71ef2586f610c8ce355a49ba7f10607de6ae4cb37b70cf21dd1e37443d9c9",
        "1bb23c95ac41567e7f9e829b8661420f1c9077bb0f87a476f3ef1d1b05871e36",
        "1b3506459409e4c75a9f983ef4bb72b0bd089187b3c3b978fc6d005ea784ef65",
        "9374f7d6021f58971bb03be0c59d52959dba5d6b58e05552e7ed01dda23008e9",
        "f0899934ff42cdab33ccdbdaf61746e827e685b39493999519d595eca52ec426",
        "51ff40bbc9a65c70075b8d9a6e7a1db79918f21082de121b7b49748b254770aa",
    ],
    "LGPL-2.1": [
        "17c738e47a36e3a3f260dd030a4f02a6c0612e1e0cb4984500718845eb0de298",
        "00f34a9909bbbe97c076dca1ef755920b7b3b7d39f12bdcab13d0a33b5afca65",
        "60e8e627ed2461e581a8eeb9609e03337b18323977db36b55e28ff1b3bb51247",
        "0a2e4397c5b22cbae18ca20eac7955fb246ae53d97162ee2db214ebeda824b52",
        "bc030970dbf62c5ddb6f5f50f8c6ec1dd55299d797d985f26bdf41e20fc84728",
        "6f56b05583a656cbeefafda0b1c75a06c5198ba3688cf21c4e7a3d34ef865981",
    ],
    "LGPL-3.0": [
        "7c04e7df01661f65a74c3ae8e9b322e5bd9a494a064336820688ca5e6371208f",
        "3feeb7bb6c671eeade4194fcf981d6cf756b1c34f152e65c45692653f5280a1a",
    ],
    "MPL-1.1": [
        "3d6082245034e3914b51e1a4cc851e058abba88c8beb10199c42b61fffcbdc42",
        "6a213b5e2395f31668d14b72152ef2b95ae7caa7524194449718938d8e899335",
    ],
    "MPL-2.0": [
        "b685d9a82170d2f80ca023c344129e07b8e1582c1939778ee63c5a3d96a576ad",
    ],
}
