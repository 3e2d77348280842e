"""Conventional romanisation tables for several scripts, each in native alphabetical order.

Entries have the form ``letter=romanisation``; an empty romanisation means the letter is dropped.
"""

import unicodedata


def _parse_mapping(entries: str) -> dict[str, str]:
    return dict(entry.split("=") for entry in entries.split())


# Latin letters that do not decompose into a base letter and a diacritic.
LATIN = _parse_mapping("æ=ae ð=d đ=d ə=e ħ=h ı=i ł=l ŋ=ng ø=o œ=oe ß=ss ŧ=t þ=th")

GREEK = _parse_mapping(
    """α=a β=b γ=g δ=d ε=e ζ=z η=e θ=th ι=i κ=k λ=l μ=m ν=n ξ=x ο=o π=p ρ=r σ=s ς=s τ=t υ=y φ=ph
    χ=ch ψ=ps ω=o"""
)

# Russian, followed by the additional letters of Ukrainian, Belarusian, Serbian and Macedonian.
CYRILLIC = _parse_mapping(
    """а=a б=b в=v г=g д=d е=e ё=yo ж=zh з=z и=i й=y к=k л=l м=m н=n о=o п=p р=r с=s т=t у=u ф=f
    х=kh ц=ts ч=ch ш=sh щ=shch ъ= ы=y ь= э=e ю=yu я=ya
    ґ=g є=ye і=i ї=yi ў=w ђ=dj ј=j љ=lj њ=nj ћ=c џ=dz ѕ=dz"""
)

ARMENIAN = _parse_mapping(
    """ա=a բ=b գ=g դ=d ե=e զ=z է=e ը=y թ=t ժ=zh ի=i լ=l խ=kh ծ=ts կ=k հ=h ձ=dz ղ=gh ճ=ch մ=m յ=y
    ն=n շ=sh ո=o չ=ch պ=p ջ=j ռ=r ս=s վ=v տ=t ր=r ց=ts ւ=w փ=p ք=k օ=o ֆ=f և=ev"""
)

GEORGIAN = _parse_mapping(
    """ა=a ბ=b გ=g დ=d ე=e ვ=v ზ=z თ=t ი=i კ=k ლ=l მ=m ნ=n ო=o პ=p ჟ=zh რ=r ს=s ტ=t უ=u ფ=p ქ=k
    ღ=gh ყ=q შ=sh ჩ=ch ც=ts ძ=dz წ=ts ჭ=ch ხ=kh ჯ=j ჰ=h"""
)

# Vowel points are optional in Hebrew and Arabic, so they are dropped like other diacritics.
HEBREW = _parse_mapping(
    """א=a ב=b ג=g ד=d ה=h ו=v ז=z ח=kh ט=t י=y כ=k ך=k ל=l מ=m ם=m נ=n ן=n ס=s ע=a פ=p ף=p צ=ts
    ץ=ts ק=q ר=r ש=sh ת=t"""
)

# Arabic, followed by the additional letters of Persian.
ARABIC = _parse_mapping(
    """ء= ا=a ب=b ة=a ت=t ث=th ج=j ح=h خ=kh د=d ذ=dh ر=r ز=z س=s ش=sh ص=s ض=d ط=t ظ=z ع=a غ=gh ف=f
    ق=q ك=k ل=l م=m ن=n ه=h و=w ؤ=u ى=a ي=y ئ=i
    پ=p چ=ch ژ=zh ک=k گ=g ی=y"""
)

# Devanagari consonants have an inherent vowel "a" unless a vowel sign or the virama suppresses it.
DEVANAGARI_CONSONANTS = _parse_mapping(
    """क=k ख=kh ग=g घ=gh ङ=n च=ch छ=chh ज=j झ=jh ञ=n ट=t ठ=th ड=d ढ=dh ण=n त=t थ=th द=d ध=dh न=n
    प=p फ=ph ब=b भ=bh म=m य=y र=r ल=l ळ=l व=v श=sh ष=sh स=s ह=h"""
)
DEVANAGARI_VOWELS = _parse_mapping(
    "अ=a आ=a इ=i ई=i उ=u ऊ=u ऋ=ri ए=e ऐ=ai ऑ=o ओ=o औ=au ँ=n ं=n ः=h"
)
DEVANAGARI_SIGNS = _parse_mapping("ा=a ि=i ी=i ु=u ू=u ृ=ri े=e ै=ai ॉ=o ो=o ौ=au ्=")

THAI = _parse_mapping(
    """ก=k ข=kh ค=kh ฆ=kh ง=ng จ=ch ฉ=ch ช=ch ซ=s ฌ=ch ญ=y ฎ=d ฏ=t ฐ=th ฑ=th ฒ=th ณ=n ด=d ต=t ถ=th
    ท=th ธ=th น=n บ=b ป=p ผ=ph ฝ=f พ=ph ฟ=f ภ=ph ม=m ย=y ร=r ฤ=rue ล=l ว=w ศ=s ษ=s ส=s ห=h ฬ=l อ=o
    ฮ=h ะ=a ั=a า=a ำ=am ิ=i ี=i ึ=ue ื=ue ุ=u ู=u เ=e แ=ae โ=o ใ=ai ไ=ai"""
)

# Overrides for kana whose Hepburn romanisation differs from their Unicode name.
HEPBURN = _parse_mapping("si=shi zi=ji ti=chi di=ji tu=tsu du=zu hu=fu")

# The initials, vowels and finals of Hangul in the Revised Romanization; "-" is silent.
_JAMO = {
    "CHOSEONG KIYEOK": "g kk n d tt r m b pp s ss - j jj ch k t p h",
    "JUNGSEONG A": "a ae ya yae eo e yeo ye o wa wae oe yo u wo we wi yu eu ui i",
    "JONGSEONG KIYEOK": "k k k n n n t l k m l l l p l m p p t t ng t t k t p t",
}
HANGUL = {
    chr(code_point): spelling.strip("-")
    for first_jamo, spellings in _JAMO.items()
    for code_point, spelling in enumerate(
        spellings.split(), ord(unicodedata.lookup(f"HANGUL {first_jamo}"))
    )
}
