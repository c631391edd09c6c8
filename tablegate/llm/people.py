"""Gazetteer used to detect person names and generate their surrogates."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product

# Common given names by Unicode script and gender, excluding names that are also ordinary words.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Helga Isabel Jane "
    "Jennifer Jessica Julia Karen Laura Linda Lucía Maria Marie Mary Olivia Patricia Sarah Sophie Susan Ursula",
    (
        "Latin",
        "male",
    ): "Ahmed Andrew Antonio Carlos Charles Daniel David François George Hans Henry Jacques James John "
    "José Joseph Juan Klaus Luis Matthew Michael Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang",
    ("Cyrillic", "female"): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    ("Cyrillic", "male"): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτρης Ιωάννης Κώστας Νίκος",
    ("Arabic", "female"): "خديجة زينب سارة عائشة فاطمة ليلى مريم",
    ("Arabic", "male"): "إبراهيم أحمد حسين خالد محمد محمود مصطفى يوسف",
    ("Han", "female"): "芳 娜 敏 静 丽 秀英 桂英 玉兰",
    ("Han", "male"): "伟 强 磊 军 勇 建国 志明 俊杰",
}
# Common surnames. The gender "any" marks surnames that have no gendered forms.
SURNAMES = {
    (
        "Latin",
        "any",
    ): "Anderson Becker Bernard Davies Dubois Evans Fernández Fischer García Hoffmann Johnson Lambert "
    "López Martínez Meyer Moreau Nguyen Novak Okafor Patel Rossi Schneider Silva Thompson Wagner Wilson",
    (
        "Cyrillic",
        "female",
    ): "Волкова Иванова Кузнецова Морозова Петрова Попова Смирнова Соколова",
    ("Cyrillic", "male"): "Волков Иванов Кузнецов Морозов Петров Попов Смирнов Соколов",
    ("Greek", "female"): "Βλάχου Καραγιάννη Μακρή Παπαδοπούλου Παππά",
    ("Greek", "male"): "Βλάχος Καραγιάννης Μακρής Παπαδόπουλος Παππάς",
    ("Arabic", "any"): "الحداد الحسيني الخطيب الشامي العلي القحطاني المصري النجار",
    ("Han", "any"): "王 李 张 刘 陈 杨 黄 赵 吴 周 徐 孙 朱 胡 郭 林",
}
# Titles, keyed by the gender they imply.
TITLES = {
    "female": "Frau Madame Miss Mme Mrs Ms Señora Sra Госпожа Κυρία السيدة الدكتورة",
    "male": "Herr Monsieur Mr Señor Sr Господин Κύριος السيد الدكتور",
    "any": "Dr Mx Prof",
}
# Particles that may precede a surname.
PARTICLES = "af al bin da de del den der di dos du la le ten ter van von zu بن بنت"
# Honorifics that follow a Han name.
HAN_HONORIFICS = "先生 女士 小姐 教授 博士 医生 老师"
# Words that are capitalised only because they start a sentence, and that may precede a name.
SENTENCE_STARTERS = (
    "About After Also An And As Ask At Before But By Call Contact Dear For From Hello Hi However If In Later Meet Of "
    "On Please Regards Since So Thanks Then To Today When Where While With Yesterday"
)
# Words that mark a capitalised phrase as a thing, place, organisation or date rather than a person.
STOP_WORDS = (
    "All Das Der Die El La Le Les Los My No Our That The These This Your "
    "Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February September October November December "
    "North South East West Central Great New Saint San Santa United National International General Public Free Open "
    "Airport Avenue Bay Bridge City County Drive Island Kingdom Lake Mount Ocean Republic River Road Square Street "
    "Agency Association Bank Center Centre Church College Commons Company Corp Council Court Department Foundation "
    "Group Hospital Hotel Inc Institute Library Ltd Ministry Museum Office Press School Society Union University "
    "Act Agreement Chapter Code Copyright Figure Licence License Policy Rights Section Software Table Terms Version"
)


@dataclass(frozen=True)
class Gazetteer:
    """Space-separated word lists. They become literals in the query plan, so limit them to thousands of words."""

    given_names: Mapping[tuple[str, str], str] = field(default_factory=GIVEN_NAMES.copy)
    surnames: Mapping[tuple[str, str], str] = field(default_factory=SURNAMES.copy)
    titles: Mapping[str, str] = field(default_factory=TITLES.copy)
    particles: str = PARTICLES
    openers: str = SENTENCE_STARTERS
    everyday_words: str = STOP_WORDS

    def scripts(self) -> list[str]:
        """Return the Unicode scripts covered by the name lists."""
        return sorted({script for script, _ in (*self.given_names, *self.surnames)})

    def name_genders(self) -> dict[str, str]:
        """Map each given name to its gender."""
        return {
            name: gender
            for (_, gender), names in self.given_names.items()
            for name in names.split()
        }

    def title_genders(self) -> dict[str, str]:
        """Map each title to its gender."""
        return {
            title: gender
            for gender, titles in self.titles.items()
            for title in titles.split()
        }

    def pools(self) -> dict[str, list[str]]:
        """Return lowercase names keyed by "<role> <script> <gender>". Unlisted genders use all names in the script."""
        pools = {}
        for role, name_lists in (
            ("given", self.given_names),
            ("surname", self.surnames),
        ):
            for script in {script for script, _ in name_lists}:
                all_names = " ".join(get_names_for_script(name_lists, script))
                for gender in ("female", "male", "any"):
                    pools[f"{role} {script} {gender}"] = (
                        name_lists.get((script, gender), all_names).lower().split()
                    )
        # A Han name is written as one word, so the full name is replaced as a unit.
        for gender in ("female", "male", "any"):
            if full_names := [
                *product(
                    pools.get(f"surname Han {gender}", ()),
                    pools.get(f"given Han {gender}", ()),
                )
            ]:
                pools[f"surname Han {gender}"] = [*map("".join, full_names)]
        return pools


def get_names_for_script(
    name_lists: Mapping[tuple[str, str], str], script: str
) -> list[str]:
    """Return all names in a script, regardless of gender."""
    return [
        name
        for (name_script, _), names in name_lists.items()
        if name_script == script
        for name in names.split()
    ]
