-- The text x with a question mark for every character that windows-1251 lacks.
regexp_replace(x, '[^\x00-\x7FЁ-ЌЎ-яё-ќўџҐґ\xA0¤¦§©«¬\xAD®°±µ¶·»–—‘’‚“”„†‡•…‰‹›€№™]', '?', 'g')
