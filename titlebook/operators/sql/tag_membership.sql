SELECT
    result_id,
    CASE
        WHEN champion IN ('Orvane Herons', 'Orvane Herons II', '岚汐灯塔队') THEN 'E'
        WHEN champion IN ('Velmoor Otters', 'Pellith Masons', '岚汐灯塔队') THEN 'W'
    END AS membership,
    CASE WHEN season >= 1970 THEN membership END AS conference
FROM finals
