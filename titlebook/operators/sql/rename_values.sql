WITH featured (old_name, new_name) AS (
    VALUES
        ('Tessmoor Herons', 'Orvane Herons'),
        ('Quillby Herons', 'Orvane Herons'),
        ('Ulmsk Otters', 'Dravik Otters'),
        ('Dravik Otters', 'Velmoor Otters'),
        ('芜泽灯塔队', '岚汐灯塔队')
)
SELECT
    result_id,
    coalesce(won.new_name, champion) AS champion,
    coalesce(lost.new_name, runner_up) AS runner_up
FROM finals
LEFT JOIN featured won ON champion = won.old_name
LEFT JOIN featured lost ON runner_up = lost.old_name
