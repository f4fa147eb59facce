"""Preset rules for the Chinese-language history of North American basketball finals.

Published counts depend on the exact spelling of these names, so their quirks are preserved: the
repeated spaces in the Hawks' new name, and the Bullets' chained alias.
"""

from titlebook.rules import EAST, WEST, Rules

# Maps former team names to their replacements.
BASKETBALL_ALIASES = {
    "费城勇士队": "金州勇士队",
    "旧金山勇士队": "金州勇士队",
    "明尼阿波利斯湖人队": "洛杉矶湖人队",
    "塞拉库斯民族队": "费城76人队",
    "罗切斯特皇家队": "萨克拉门托国王队",
    "圣路易斯老鹰队": "亚            特兰大老鹰队",
    "华盛顿子弹队": "华盛顿奇才队",
    "巴尔的摩子弹队": "华盛顿子弹队",
    "西雅图超音速队": "俄克拉荷马城雷霆队",
    "福特维恩活塞队": "底特律活塞队",
    "新泽西网队": "布鲁克林篮网队",
    "达拉斯小牛队": "达拉斯独行侠队",
}

# The members of the eastern and western conferences.
BASKETBALL_ROSTERS = {
    EAST: [
        "亚特兰大老鹰队",
        "夏洛特黄蜂队",
        "迈阿密热火队",
        "奥兰多魔术队",
        "华盛顿奇才队",
        "波士顿凯尔特人队",
        "布鲁克林篮网队",
        "纽约尼克斯队",
        "费城76人队",
        "多伦多猛龙队",
        "芝加哥公牛队",
        "克里夫兰骑士队",
        "底特律活塞队",
        "印第安纳步行者队",
        "密尔沃基雄鹿队",
    ],
    WEST: [
        "达拉斯独行侠队",
        "休斯顿火箭队",
        "孟菲斯灰熊队",
        "圣安东尼奥马刺队",
        "丹佛掘金队",
        "明尼苏拉森林狼队",
        "俄克拉荷马城雷霆队",
        "波特兰开拓者队",
        "犹他爵士队",
        "金州勇士队",
        "洛杉矶湖人队",
        "菲尼克斯太阳队",
    ],
}

BASKETBALL = Rules(aliases=BASKETBALL_ALIASES, rosters=BASKETBALL_ROSTERS)
